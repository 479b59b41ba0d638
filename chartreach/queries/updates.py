"""Queries that analyse corrections and apply them to stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartreach.analyses import revisions
from chartreach.plans.maintenance import ChartStore, MaintainedStudy, republish
from chartreach.plans.merging import CHART_RULES, FEATURE_RULES, UpsertTable
from chartreach.queries import inputs
from chartreach.schemas import PLAY_COLUMNS
from chartreach.sources.scratch import scratch_folder
from chartreach.sources.tables import load_table
from chartreach.study import DEFAULT_STUDY, Study


def reexport_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries that the re-export would insert, delete and update."""
    return revisions.compute_reexport_changes(
        inputs.charts(spark, data_dir), load_table(spark, data_dir, "charts_reexport")
    )


def feature_remeasurement_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drift between the catalogue's audio features and their new measurements."""
    updates = load_table(spark, data_dir, "feature_updates")
    return revisions.compute_feature_drift(inputs.features(spark, data_dir), updates)


def merge_chart_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the charts into a table and upsert corrected and late-arriving rows."""
    table = UpsertTable(spark, scratch_folder(spark, "charts"), CHART_RULES)
    table.load(inputs.charts(spark, data_dir))
    table.merge(load_table(spark, data_dir, "chart_updates"))
    return table.read()


def merge_feature_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalogue into a table and upsert feature updates that have complete measurements."""
    table = UpsertTable(spark, scratch_folder(spark, "features"), FEATURE_RULES)
    table.load(inputs.features(spark, data_dir))
    table.merge(load_table(spark, data_dir, "feature_updates"))
    return table.read()


def refresh_joined_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the joined table and refresh it from the chart and feature update feeds."""
    study = MaintainedStudy(spark, scratch_folder(spark, "study"))
    study.store.load(*inputs.load_charts_and_features(spark, data_dir))
    study.catch_up()
    study.refresh(*_load_feeds(spark, data_dir))
    return study.read().select(*PLAY_COLUMNS)


def republish_corrected_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both update feeds, republish two studies that share a store, and return each metric before and after."""
    store = ChartStore(spark, scratch_folder(spark, "store"))
    store.load(*inputs.load_charts_and_features(spark, data_dir))
    studies = [DEFAULT_STUDY, Study(origin="global")]
    return republish(
        store, studies, *_load_feeds(spark, data_dir), scratch_folder(spark, "answers")
    ).drop("year")


def chart_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each region's monthly totals as of each correction date."""
    return revisions.build_revision_history(
        inputs.charts(spark, data_dir), load_table(spark, data_dir, "chart_updates")
    )


def _load_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "chart_updates"), load_table(
        spark, data_dir, "feature_updates"
    )
