"""Streaming queries. Each job runs until it has processed all files in its source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartreach.analyses.cohort import get_cohort_keys
from chartreach.analyses.styles import fit_styles
from chartreach.queries import inputs
from chartreach.schemas import PLAY_COLUMNS
from chartreach.sources.scratch import scratch_folder
from chartreach.sources.tables import table_path
from chartreach.streaming.charts import (
    ChartSpans,
    MonthSplit,
    WeeklyStreams,
    WideReachAlerts,
)
from chartreach.streaming.cohort import CohortJoin, RegionStatistics
from chartreach.streaming.feeds import ChartUpsert, FeedLateness, StyleScoring
from chartreach.streaming.job import StreamJob


def streaming_month_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition incoming chart rows by month and compute monthly totals."""
    return _run_stream_job(MonthSplit(spark, scratch_folder(spark, "stream")), data_dir)


def streaming_cohort_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the joined table as chart rows arrive and tracks enter the cohort."""
    job = CohortJoin(
        spark,
        scratch_folder(spark, "stream"),
        inputs.features(spark, data_dir),
        columns=PLAY_COLUMNS,
    )
    return _run_stream_job(job, data_dir)


def streaming_chart_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain chart spans per track, region and year as chart rows arrive."""
    return _run_stream_job(ChartSpans(spark, scratch_folder(spark, "stream")), data_dir)


def streaming_region_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the regional statistics (questions 2 and 3) as chart rows arrive."""
    charts, features = inputs.load_charts_and_features(spark, data_dir)
    job = RegionStatistics(
        spark, scratch_folder(spark, "stream"), features, get_cohort_keys(charts)
    )
    return _run_stream_job(job, data_dir)


def streaming_weekly_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum streams by region and week as chart rows arrive, deduplicating redelivered rows."""
    return _run_stream_job(
        WeeklyStreams(spark, scratch_folder(spark, "stream")), data_dir
    )


def streaming_wide_reach_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each track as soon as it has charted in five regions."""
    return _run_stream_job(
        WideReachAlerts(spark, scratch_folder(spark, "stream")), data_dir
    )


def streaming_chart_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert chart rows from the correction feed, keeping the latest version of each."""
    return _run_stream_job(
        ChartUpsert(spark, scratch_folder(spark, "stream")), data_dir
    )


def streaming_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily lateness metrics for the chart correction feed."""
    return _run_stream_job(
        FeedLateness(spark, scratch_folder(spark, "stream")), data_dir
    )


def streaming_style_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign newly measured tracks to style clusters as they arrive, using the saved model."""
    model_path = inputs.empty_study_folder(spark).style_model
    fit_styles(inputs.cohort_tracks(spark, data_dir)).save(spark, model_path)
    job = StyleScoring(spark, scratch_folder(spark, "stream"), model_path)
    return _run_stream_job(job, data_dir)


def _run_stream_job(job: StreamJob, data_dir: str) -> DataFrame:
    return job.run(table_path(data_dir, job.source))
