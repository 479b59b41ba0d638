"""Queries that select the cohort and join it to its audio features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartreach.analyses import cohort
from chartreach.plans.answers import register_analysis_view
from chartreach.plans.preparation import store_joined_table
from chartreach.queries import inputs
from chartreach.schemas import CHARTS, FEATURES
from chartreach.sources.delimited import scan_csv


def prepare_joined_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the joined table from CSV exports, write it as Parquet and read it back."""
    folder = inputs.folder_with_csv_exports(spark, data_dir)
    charts = scan_csv(spark, folder.charts_csv, CHARTS)
    features = scan_csv(spark, folder.features_csv, FEATURES)
    return store_joined_table(cohort.Cohort(charts, features), folder.joined).joined


def prepare_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cohort's tracks and the joined table's rows."""
    return cohort.prepare_counts(*inputs.load_charts_and_features(spark, data_dir))


def cohort_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tracks that charted in the origin market during the study year."""
    return cohort.get_cohort_keys(inputs.charts(spark, data_dir))


def cohort_chart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cohort's raw rows, flagging those that also match on the full URL."""
    return cohort.get_cohort_rows(inputs.charts(spark, data_dir))


def one_row_per_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the joined table by track, keeping the first appearance."""
    return cohort.one_row_per_track(inputs.load_cohort(spark, data_dir))


def analysis_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register CSV exports as catalog tables, and create the typed cohort view over them."""
    return register_analysis_view(
        spark, inputs.folder_with_csv_exports(spark, data_dir)
    )
