"""Input loaders and setup helpers shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartreach.analyses.audio import deduplicate_audio_features
from chartreach.analyses.cohort import Cohort, compute_cohort_presence
from chartreach.parallelism import run_concurrently, repartition_if_needed
from chartreach.plans.layout import StudyFolder
from chartreach.plans.reporting import REPORTS, make_report
from chartreach.sources.delimited import export_csv, write_csv
from chartreach.sources.scratch import materialize, scratch_folder
from chartreach.sources.tables import load_table, write_parquet


def charts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "charts")


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "features")


def load_charts_and_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return charts(spark, data_dir), features(spark, data_dir)


def load_cohort(spark: SparkSession, data_dir: str) -> Cohort:
    return Cohort(*load_charts_and_features(spark, data_dir))


def load_cohort_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_cohort_presence(charts(spark, data_dir))


def cohort_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined table's tracks with their audio features, materialized because models read them repeatedly."""
    return materialize(load_cohort(spark, data_dir).tracks(), "tracks")


def catalogue_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_audio_features(features(spark, data_dir))


def empty_study_folder(spark: SparkSession) -> StudyFolder:
    return StudyFolder(scratch_folder(spark, "study"))


def folder_with_joined_table(spark: SparkSession, data_dir: str) -> StudyFolder:
    folder = empty_study_folder(spark)
    joined = Cohort(
        repartition_if_needed(charts(spark, data_dir)), features(spark, data_dir)
    ).joined_table()
    write_parquet(joined, folder.joined)
    return folder


def folder_with_csv_exports(spark: SparkSession, data_dir: str) -> StudyFolder:
    """Create a study folder with both input tables exported unchanged in their source CSV format."""
    folder = empty_study_folder(spark)
    write_tasks = [
        lambda: export_csv(charts(spark, data_dir), folder.charts_csv),
        lambda: export_csv(features(spark, data_dir), folder.features_csv),
    ]
    run_concurrently(spark, write_tasks)
    return folder


def build_report_from_result(result: DataFrame, report_name: str) -> DataFrame:
    """Write the report's source result as CSV, and build the report from the written files."""
    folder, (result_name, _) = (
        empty_study_folder(result.sparkSession),
        REPORTS[report_name],
    )
    write_csv(result, folder.result(result_name))
    return make_report(result.sparkSession, folder, report_name)
