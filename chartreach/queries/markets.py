"""Queries for consumption by market and the diffusion of tracks and artists across markets."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from chartreach.analyses import (
    consumption,
    credits,
    diffusion,
    positions,
    prediction,
    sketches,
)
from chartreach.analyses.cohort import get_cohort_keys
from chartreach.plans.artists import store_artist_tables
from chartreach.queries import inputs
from chartreach.sources.scratch import materialize, scratch_folder
from chartreach.study import DEFAULT_STUDY


def monthly_weighted_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's monthly audio profile, weighted by streams."""
    return consumption.compute_monthly_weighted_profile(
        inputs.load_cohort(spark, data_dir)
    )


def country_total_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of each cohort track's total streams across countries."""
    return consumption.compute_country_total_concentration(
        inputs.load_cohort(spark, data_dir)
    )


def concentration_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each track's stream variance into between-country and day-to-day components."""
    return consumption.decompose_stream_variance(inputs.load_cohort(spark, data_dir))


def rank_stream_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit streams as a function of rank for each chart, so that ranks can be compared across markets."""
    return positions.fit_rank_stream_curve(inputs.charts(spark, data_dir))


def cohort_stream_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cohort's share of all charted streams by region and month."""
    return consumption.cohort_stream_share(inputs.charts(spark, data_dir))


def cohort_stream_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the cohort's rows, tracks and streams by region, month and chart, with all subtotals."""
    return consumption.build_cohort_stream_cube(inputs.load_cohort(spark, data_dir))


def top_tracks_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most streamed tracks per region and month, flagging cohort tracks."""
    return consumption.top_tracks_by_region_month(inputs.charts(spark, data_dir))


def spread_from_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many days each region leads or lags the origin market in charting cohort tracks."""
    return diffusion.spread_from_origin(inputs.charts(spark, data_dir))


def region_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the similarity between markets by shared cohort tracks and by streams."""
    return diffusion.region_similarity(inputs.load_cohort_presence(spark, data_dir))


def region_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank markets with PageRank, based on how often tracks chart there before other markets."""
    return diffusion.region_influence_rank(inputs.charts(spark, data_dir))


def frequent_region_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of foreign markets that frequently chart the same cohort tracks."""
    return diffusion.find_frequent_region_sets(
        inputs.load_cohort_presence(spark, data_dir)
    )


def track_market_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift per track and country: actual streams relative to those expected from popularity and market size."""
    return diffusion.track_market_lift(inputs.charts(spark, data_dir))


def artist_credit_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the catalogue's artist lists into stored artist and credit tables, and return them joined."""
    return store_artist_tables(
        inputs.features(spark, data_dir), scratch_folder(spark, "artists")
    )


def artist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort artist's market reach and share of streams from foreign markets."""
    return credits.compute_artist_reach(
        inputs.load_cohort_presence(spark, data_dir), inputs.features(spark, data_dir)
    )


def artist_collaboration_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hops from each catalogue artist to the nearest cohort artist in the collaboration graph."""
    charts, features = inputs.load_charts_and_features(spark, data_dir)
    return credits.artist_collaboration_hops(features, get_cohort_keys(charts))


def approx_distinct_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize track sketches per region and month, and estimate distinct track counts from them."""
    track_sketches = materialize(
        sketches.build_track_sketches(inputs.charts(spark, data_dir)), "sketches"
    )
    return sketches.estimate_distinct_tracks(track_sketches)


def approx_stream_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of streams per chart row, by region and year."""
    return sketches.estimate_stream_quantiles(inputs.charts(spark, data_dir))


def approx_region_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly overlap between each pair of markets across all charted tracks."""
    return sketches.estimate_region_overlap(inputs.charts(spark, data_dir))


def region_stream_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return week-ahead forecasts of each region's daily streams for December, alongside the actuals."""
    forecast_period = datetime.date(DEFAULT_STUDY.year, 12, 1), DEFAULT_STUDY.last_day
    return prediction.region_stream_forecast(
        inputs.charts(spark, data_dir), *forecast_period
    )


def region_track_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten cohort tracks per region that have not charted there but are likely to be streamed."""
    return prediction.region_track_recommendations(inputs.charts(spark, data_dir))
