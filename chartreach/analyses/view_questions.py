"""The four study questions, computed directly from the raw inputs with the catalog view's semantics.

Results match ``sql_questions.VIEW_QUESTIONS`` without building the view's rows. Chart rows are pre-aggregated
per url and catalogue rows per id before the join, so a hot track with a heavily duplicated id costs the sum of
the two row counts rather than their product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from chartreach.analyses.cohort import is_cohort_member
from chartreach.analyses.entries import filter_year, with_parsed_columns
from chartreach.analyses.questions import MIN_REGION_ROWS, MIN_WIDE_REACH_REGIONS
from chartreach.analyses.sql_questions import VIEW_QUESTIONS
from chartreach.analyses.view import get_origin_urls
from chartreach.functions.parsing import parse_decimal
from chartreach.functions.statistics import (
    mean,
    round_for_ranking,
    variance,
    weighted_mean,
)
from chartreach.operators.joins import join_with_fixed_salt
from chartreach.operators.moments import (
    covariance_name,
    moments,
    pool_moments,
    pooled_correlation,
)
from chartreach.operators.projection import compute_once
from chartreach.schemas import PROFILE_VALUES, STREAM_PREDICTORS
from chartreach.sources.catalog import query_dataframe
from chartreach.sources.scratch import materialize
from chartreach.study import DEFAULT_STUDY, Study

_STREAMS = ("streams", "streams")


def chart_longevity(
    charts: DataFrame, features: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute chart longevity per region (question 1).

    A span's duration is null unless its minimum and maximum date strings are both valid dates.
    """
    # String min/max needs a sort aggregate. Valid dates have the same order once parsed, and allow a hash aggregate.
    invalid_date = when(col("day").isNull(), col("chart_date")).alias("odd_date")
    parts = with_parsed_columns(filter_year(charts, study), "day").groupBy(
        "url", "region", invalid_date
    )
    parts = parts.agg(
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        count("*").alias("entries"),
    )
    date_bounds = {
        name: coalesce("odd_date", col(name).cast("string"))
        for name in ("first_date", "last_date")
    }

    merge_exprs = {
        "first_date": F.min("first_date"),
        "last_date": F.max("last_date"),
        "entries": F.sum("entries"),
    }
    spans = _aggregate_cohort_by_track_region(
        parts.withColumns(date_bounds), study, **merge_exprs
    ).join(_aggregate_catalogue_stats(features), "track_id")
    return query_dataframe(
        spans.withColumn("entries", col("entries") * col("copies")),
        VIEW_QUESTIONS.longevity_of_stays,
    )


def feature_profile(
    charts: DataFrame, features: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute mean audio features per region (question 2). Means ignore nulls, while ``cnt`` counts all rows."""
    entry_counts = _aggregate_cohort_by_track_region(
        filter_year(charts, study).withColumn("entries", lit(1)),
        study,
        entries=F.sum("entries"),
    )
    weights = {
        f"{name}_rows": col("entries") * col(f"{name}_copies")
        for name in PROFILE_VALUES
    }
    weighted = entry_counts.join(
        _aggregate_catalogue_stats(features, PROFILE_VALUES), "track_id"
    ).withColumns(weights)
    means = (weighted_mean(name, f"{name}_rows").alias(name) for name in PROFILE_VALUES)
    regions = weighted.groupBy("region").agg(
        *means, F.expr("sum(entries * copies) AS cnt")
    )
    return regions.orderBy(desc("cnt"), "region")


def stream_correlation(
    charts: DataFrame, features: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Correlate streams with audio features per region (question 3).

    Each feature is null in different rows, so its moments are pooled with separate weights.
    """
    urls = _join_urls_to_catalogue(charts, features, study, list(STREAM_PREDICTORS))
    predictor_structs = (
        struct(
            lit(short_name).alias("predictor"),
            (col("measured") * col(f"{name}_copies")).alias("paired"),
            col(name).alias("audio"),
            col(f"{name}_variance").alias(covariance_name("audio", "audio")),
        )
        for name, short_name in STREAM_PREDICTORS.items()
    )
    stream_stats = _aggregate_stream_stats(charts, study, ["region"])
    parts = stream_stats.join(urls, "url").select(
        *stream_stats.columns, "copies", inline(array(*predictor_structs))
    )

    pairs = [_STREAMS, ("streams", "audio"), ("audio", "audio")]
    totals = {"cnt": F.expr("sum(measured * copies)")}
    pooled = pool_moments(parts, ["region", "predictor"], "paired", pairs, totals)
    correlations = (
        F.max(
            when(col("predictor") == short_name, pooled_correlation("streams", "audio"))
        ).alias(f"corr_{short_name}")
        for short_name in STREAM_PREDICTORS.values()
    )
    regions = pooled.groupBy("region").agg(*correlations, F.max("cnt").alias("cnt"))
    return regions.where(col("cnt") >= MIN_REGION_ROWS).orderBy(desc("cnt"), "region")


def stream_concentration(
    charts: DataFrame, features: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Rank tracks by the coefficient of variation of their streams (question 4).

    Duplicate catalogue ids affect neither the mean nor the population standard deviation.
    """
    group_keys = ["title", "region"]
    parts = join_with_fixed_salt(
        _aggregate_stream_stats(charts, study, group_keys),
        _join_urls_to_catalogue(charts, features, study),
        ["url"],
        group_keys,
    )
    totals = {"country_count": count_distinct("region")}
    tracks = pool_moments(parts, ["track_id", "title"], "measured", [_STREAMS], totals)
    stddev = sqrt(covariance_name(*_STREAMS)).alias("std_streams")
    return (
        tracks.where(col("country_count") >= MIN_WIDE_REACH_REGIONS)
        .select(
            "track_id",
            "title",
            "country_count",
            col("streams").alias("avg_streams"),
            stddev,
        )
        .withColumn("cv", try_divide("std_streams", "avg_streams"))
        .orderBy(round_for_ranking("cv").desc(), "track_id", "title")
        .limit(VIEW_QUESTIONS.top_tracks)
    )


def _aggregate_cohort_by_track_region(
    parts: DataFrame, study: Study, **merge_exprs: Column
) -> DataFrame:
    """Aggregate by ``track_id`` and ``region`` over urls that charted in the origin market, identified in the same scan.

    The aggregates run twice, per url and then per track, so each must accept its own output as input.
    """
    aggregates = [expr.alias(name) for name, expr in merge_exprs.items()]
    urls = (
        parts.groupBy("url", "region")
        .agg(*aggregates)
        .withColumn("member", is_cohort_member(study.in_origin(), "url"))
    )
    return (
        with_parsed_columns(urls.where("member"), "track_id")
        .groupBy("track_id", "region")
        .agg(*aggregates)
    )


def _aggregate_stream_stats(
    charts: DataFrame, study: Study, group_keys: Sequence[str]
) -> DataFrame:
    """Compute the non-null count (``measured``), mean and variance of streams per ``url`` and ``group_keys``."""
    rows = with_parsed_columns(
        filter_year(charts.where(col("streams").isNotNull()), study), "streams"
    )
    statistics = (expr.alias(name) for name, expr in moments([_STREAMS]).items())
    return (
        rows.where(col("streams").isNotNull())
        .groupBy("url", *group_keys)
        .agg(count("*").alias("measured"), *statistics)
    )


def _aggregate_catalogue_stats(
    features: DataFrame, feature_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count (``copies``) and each feature's mean, variance and non-null count per ``track_id``."""
    rows = features.select(col("id").alias("track_id"), *feature_columns)
    aggregates = [count("*").alias("copies")]
    if feature_columns:
        rows = compute_once(
            rows, **{name: parse_decimal(name) for name in feature_columns}
        )
    for name in feature_columns:
        feature_stats = {
            name: mean(name),
            f"{name}_variance": variance(name),
            f"{name}_copies": count(name),
        }
        aggregates += [expr.alias(column) for column, expr in feature_stats.items()]
    return rows.groupBy("track_id").agg(*aggregates)


def _join_urls_to_catalogue(
    charts: DataFrame,
    features: DataFrame,
    study: Study,
    feature_columns: Sequence[str] = (),
) -> DataFrame:
    """Inner join the origin market's urls to per-track catalogue statistics, returning one row per url."""
    urls = materialize(get_origin_urls(charts, study), "urls")
    tracks = _aggregate_catalogue_stats(features, feature_columns).join(
        urls.select("track_id").distinct(), "track_id", "left_semi"
    )
    return join_with_fixed_salt(urls, tracks, ["track_id"], ["url"])
