"""Queries for chart longevity and track performance over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartreach.analyses import consumption, credits, longevity, positions, questions
from chartreach.queries import inputs
from chartreach.sources.tables import load_table


def chart_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the span between each cohort track's first and last chart day in each region."""
    return questions.chart_spans(inputs.load_cohort(spark, data_dir))


def longevity_by_origin_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chart longevity (question 1) for every origin market and year."""
    return longevity.compute_longevity_by_origin_and_year(
        inputs.charts(spark, data_dir)
    )


def longevity_of_listed_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chart longevity (question 1) for a manually maintained list of track URLs."""
    listed_urls = load_table(spark, data_dir, "listed_urls")
    return longevity.compute_listed_track_longevity(
        inputs.charts(spark, data_dir), listed_urls
    )


def longevity_by_release_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chart longevity (question 1) separately for new releases and older tracks."""
    return longevity.compute_longevity_by_release_age(
        inputs.load_cohort(spark, data_dir)
    )


def chart_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find continuous chart streaks and re-entries, which a first-to-last span does not capture."""
    return longevity.find_chart_streaks(inputs.charts(spark, data_dir))


def chart_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate chart survival of cohort tracks per region, accounting for right-censoring at year end."""
    return longevity.chart_survival(inputs.load_cohort_presence(spark, data_dir))


def stream_decay_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stream decay of cohort tracks per region, by weeks since chart entry."""
    return longevity.compute_stream_decay_curve(inputs.charts(spark, data_dir))


def stream_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a track's streams on a chart reach twice their recent baseline."""
    return consumption.detect_stream_surges(inputs.charts(spark, data_dir))


def track_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each track's title history, which explains spans split by a title change."""
    return longevity.build_track_title_history(inputs.charts(spark, data_dir))


def song_version_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group track IDs that are releases of the same song, so their chart histories can be combined."""
    return credits.song_version_groups(inputs.charts(spark, data_dir))


def song_longevity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chart longevity (question 1) with all releases of each song combined."""
    charts = inputs.charts(spark, data_dir)
    return longevity.compute_song_longevity(charts, credits.song_version_groups(charts))


def cohort_chart_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each cohort track's peak position per region, and its lag relative to the origin market."""
    return positions.find_cohort_chart_peaks(inputs.charts(spark, data_dir))


def viral_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the viral-to-top-chart conversion rate and time to conversion per region."""
    return positions.compute_viral_conversion(inputs.charts(spark, data_dir))
