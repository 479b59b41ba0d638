"""Data quality checks for the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartreach.analyses import credits, quality
from chartreach.plans import validation
from chartreach.queries import inputs
from chartreach.sources.scratch import scratch_folder
from chartreach.sources.tables import table_path


def validate_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows that fail validation, and return failure counts per rule."""
    charts_path = table_path(data_dir, "charts")
    features_path = table_path(data_dir, "features")
    return validation.validate_raw_tables(
        spark, charts_path, features_path, scratch_folder(spark, "validated")
    )


def cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the chart rows remaining after each preparation step, per region."""
    return quality.cohort_funnel(*inputs.load_charts_and_features(spark, data_dir))


def tracks_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cohort tracks dropped by the feature join, and the resulting data loss."""
    return quality.find_tracks_missing_features(
        *inputs.load_charts_and_features(spark, data_dir)
    )


def match_lost_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each charted track without audio features to the closest catalogue title by the same artists."""
    return credits.match_lost_tracks(*inputs.load_charts_and_features(spark, data_dir))


def chart_slot_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chart positions that were delivered more than once, and classify each conflict."""
    return quality.chart_slot_conflicts(inputs.charts(spark, data_dir))


def chart_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing dates in each region's charts, since gaps distort chart durations and totals."""
    return quality.find_chart_calendar_gaps(inputs.charts(spark, data_dir))


def trend_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the publisher's trend labels against day-over-day rank changes."""
    return quality.audit_trend_labels(inputs.charts(spark, data_dir))
