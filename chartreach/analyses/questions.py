"""The study's four questions, computed directly from the raw inputs.

Chart types are pooled, strings are compared without normalization, and tracks are weighted by joined row count.
``sql_questions`` runs the same analyses on a persisted joined table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    sqrt,
    try_divide,
    when,
)

from chartreach.analyses.cohort import Cohort
from chartreach.functions.dates import span_days
from chartreach.functions.statistics import mean, variance, weighted_mean
from chartreach.operators.moments import moments, pool_moments, pooled_correlation
from chartreach.schemas import PROFILE_VALUES, STREAM_PREDICTORS

# Minimum entries for a valid span, rows for a regional statistic, and regions for a wide-reach track.
MIN_SPAN_ENTRIES = 2
MIN_REGION_ROWS = 101
MIN_WIDE_REACH_REGIONS = 5


def chart_spans(cohort: Cohort, min_entries: int = MIN_SPAN_ENTRIES) -> DataFrame:
    """Compute ``chart_days`` (first to last date) and ``chart_entries`` per track, title and region."""
    spans = cohort.totals(
        ["title", "region"],
        {"chart_entries": count("*")},
        {"chart_days": span_days("chart_date")},
    )
    valid_spans = spans.where(col("chart_entries") >= min_entries)
    return valid_spans.select(
        "track_id", "title", "region", "chart_days", "chart_entries"
    )


def mean_span_aggregates() -> list[Column]:
    """Return aggregate expressions for the mean days and entries per span."""
    return [avg(name).alias(f"avg_{name}") for name in ("chart_days", "chart_entries")]


def compute_regional_longevity(spans: DataFrame) -> DataFrame:
    """Compute the mean chart span per region, sorted longest first."""
    region_stats = spans.groupBy("region").agg(
        *mean_span_aggregates(), count("*").alias("track_count")
    )
    return region_stats.orderBy(desc("avg_chart_days"), "region")


def chart_longevity(cohort: Cohort) -> DataFrame:
    """Compute how long cohort tracks stay on each region's charts (question 1).

    A track whose title changes has a separate span for each title.
    """
    return compute_regional_longevity(chart_spans(cohort))


def compute_regional_means(cohort: Cohort, features: Sequence[str]) -> DataFrame:
    """Compute audio feature means and the row count (``cnt``) over each region's joined rows."""
    track_region_stats = cohort.totals(
        ["region"],
        {"cnt": count("*")},
        catalogue={name: mean(name) for name in features},
    )
    means = (weighted_mean(name, "cnt").alias(name) for name in features)
    return track_region_stats.groupBy("region").agg(*means, F.sum("cnt").alias("cnt"))


def feature_profile(cohort: Cohort) -> DataFrame:
    """Compute each region's mean audio profile (question 2), sorted by row count in descending order."""
    return _order_by_row_count(
        compute_regional_means(cohort, PROFILE_VALUES).withColumnsRenamed(
            STREAM_PREDICTORS
        )
    )


def track_region_aggregates() -> (
    tuple[dict[str, Column], dict[str, Column], dict[str, Column]]
):
    """Return aggregate expressions for row counts, stream moments and audio moments per track and region.

    ``cnt`` counts all rows and ``measured`` counts rows with non-null streams. Within a track-region group, every
    chart row joins to every catalogue row, so streams and audio features covary only between groups.
    """
    counts = {"cnt": count("*"), "measured": count("streams")}
    return (
        counts,
        moments([("streams", "streams")]),
        moments([(name, name) for name in STREAM_PREDICTORS]),
    )


def compute_regional_moments(
    track_region_stats: DataFrame, sum_columns: Sequence[str] = ("cnt",)
) -> DataFrame:
    """Pool the ``track_region_aggregates`` results by region and sum the columns in ``sum_columns``."""
    column_pairs = [
        ("streams", "streams"),
        *((other, name) for name in STREAM_PREDICTORS for other in ("streams", name)),
    ]
    return pool_moments(
        track_region_stats,
        ["region"],
        "measured",
        column_pairs,
        {name: F.sum(name) for name in sum_columns},
    )


def stream_correlations() -> list[Column]:
    """Return expressions correlating streams with four audio features, for ``compute_regional_moments`` output."""
    return [
        pooled_correlation("streams", name).alias(f"corr_{short_name}")
        for name, short_name in STREAM_PREDICTORS.items()
    ]


def stream_correlation(cohort: Cohort, min_rows: int = MIN_REGION_ROWS) -> DataFrame:
    """Compute the correlations between streams and audio features per region (question 3).

    Rows with null streams count towards ``cnt`` and ``min_rows`` but are excluded from the correlations.
    """
    region_moments = compute_regional_moments(
        cohort.totals(["region"], *track_region_aggregates())
    ).where(col("cnt") >= min_rows)
    return _order_by_row_count(
        region_moments.select("region", *stream_correlations(), "cnt")
    )


def stream_concentration(
    cohort: Cohort, min_regions: int = MIN_WIDE_REACH_REGIONS
) -> DataFrame:
    """Rank wide-reach tracks by the coefficient of variation (``cv``) of their streams, highest first (question 4).

    Daily rows are pooled, so ``cv`` reflects variation over time as well as between regions.
    """
    stream_aggregates = {
        "country_count": count_distinct(
            when(col("streams").isNotNull(), col("region"))
        ),
        "avg_streams": mean("streams"),
        "variance": variance("streams"),
    }
    track_stats = cohort.totals(
        ["title"],
        {"measured": count("streams")},
        stream_aggregates,
        only=col("streams").isNotNull(),
    )
    sample_stddev = sqrt(col("variance") * try_divide("measured", col("measured") - 1))
    return (
        track_stats.where(col("country_count") >= min_regions)
        .select(
            "track_id",
            "title",
            "country_count",
            "avg_streams",
            sample_stddev.alias("std_streams"),
        )
        .withColumn("cv", try_divide("std_streams", "avg_streams"))
        .orderBy(desc("cv"), "track_id", "title")
    )


def _order_by_row_count(region_stats: DataFrame) -> DataFrame:
    return region_stats.orderBy(desc("cnt"), "region")
