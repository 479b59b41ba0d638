"""Build report tables from a study's stored results."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartreach.analyses import reports
from chartreach.parallelism import run_concurrently
from chartreach.plans.layout import RESULT_LAYOUTS, StudyFolder
from chartreach.sources.delimited import load_result, write_csv

# Maps each report name to its source result and builder function.
REPORTS = {
    "longevity_leaders": ("q1", reports.longevity_leaders),
    "normalized_profile": ("q2", reports.normalized_profile),
    "correlation_matrix": ("q3", reports.correlation_matrix),
    "concentration_extremes": ("q4", reports.concentration_extremes),
    "cluster_profile_report": ("cluster_summary", reports.cluster_profile),
}


def read_result(spark: SparkSession, folder: StudyFolder, name: str) -> DataFrame:
    return load_result(spark, folder.result(name), RESULT_LAYOUTS[name])


def make_report(spark: SparkSession, folder: StudyFolder, name: str) -> DataFrame:
    result_name, build_report = REPORTS[name]
    return build_report(read_result(spark, folder, result_name))


def publish_reports(spark: SparkSession, folder: StudyFolder) -> None:
    """Write every report as a CSV folder."""
    run_concurrently(
        spark,
        [
            partial(write_csv, make_report(spark, folder, name), folder.report(name))
            for name in REPORTS
        ],
    )
