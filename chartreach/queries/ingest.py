"""Queries that ingest raw exports and run the study end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartreach.analyses.consumption import compute_monthly_totals
from chartreach.plans.full_run import StudyRun
from chartreach.plans.intake import take_in_deliveries
from chartreach.queries import inputs
from chartreach.sources.deliveries import parse_deliveries
from chartreach.sources.monthly import read_months, split_by_month
from chartreach.sources.scratch import scratch_folder
from chartreach.sources.tables import load_table, table_path


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage from raw charts to report tables, and count the rows of each output."""
    charts_path = table_path(data_dir, "charts")
    features_path = table_path(data_dir, "features")
    study_run = StudyRun(
        spark, charts_path, features_path, scratch_folder(spark, "study")
    )
    study_run.run()
    return study_run.row_counts()


def read_chart_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered CSV files into the nine raw columns, flagging malformed records."""
    return parse_deliveries(load_table(spark, data_dir, "chart_files"))


def delivery_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest delivered records, quarantine invalid ones and return a per-file report."""
    return take_in_deliveries(
        load_table(spark, data_dir, "chart_files"), scratch_folder(spark, "intake")
    )


def split_charts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the chart export's dates, write it as CSV partitioned by month and read it back."""
    archive_path = scratch_folder(spark, "months")
    split_by_month(inputs.charts(spark, data_dir), archive_path)
    return read_months(spark, archive_path)


def resplit_reexported_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite monthly partitions from a second export, and return the resulting totals per month."""
    archive_path = scratch_folder(spark, "months")
    for table_name in ("charts", "charts_reexport"):
        split_by_month(load_table(spark, data_dir, table_name), archive_path)
    return compute_monthly_totals(read_months(spark, archive_path)).drop("day_count")
