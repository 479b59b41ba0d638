"""Analyses by chart rank and chart type, which the four questions do not distinguish."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    date_add,
    datediff,
    dayofyear,
    exp,
    log,
    shiftleft,
    shiftright,
    trunc,
    try_divide,
    when,
    year,
)

from chartreach.analyses.cohort import filter_cohort_members
from chartreach.analyses.entries import (
    chart_entries,
    filter_dated_rows,
    filter_year,
    has_positive_streams,
    with_parsed_columns,
)
from chartreach.analyses.questions import MIN_REGION_ROWS
from chartreach.functions.statistics import correlation, variance
from chartreach.study import DEFAULT_STUDY, Study

# Name prefixes of the two chart types. Top charts are ranked by streams, viral charts by sharing.
TOP_LIST = "top200"
VIRAL_LIST = "viral50"

_DAY_BITS = 9


def find_cohort_chart_peaks(
    charts: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find each cohort track's best rank per region in the study year, and the first day it reached that rank.

    ``days_to_peak`` is measured from the track's first ranked day in the region, and ``days_after_origin``
    from its earliest peak in the origin market.
    """
    is_ranked = col("day").isNotNull() & (col("rank") >= 1)
    # Pack rank and day of year into one long to avoid the sort that min() on a struct would require.
    packed_rank_day = (
        shiftleft(col("rank").cast("long"), _DAY_BITS) + dayofyear("day") - 1
    )
    track_region_stats = with_parsed_columns(
        filter_year(charts, study), "track_id", "day", "rank"
    ).groupBy("track_id", "region")
    track_region_stats = track_region_stats.agg(
        F.min(when(is_ranked, col("day"))).alias("first_day"),
        F.min(when(is_ranked, packed_rank_day)).alias("peak"),
    )
    peak_day = date_add(
        trunc("first_day", "year"), (col("peak") % 2**_DAY_BITS).cast("int")
    )
    peaks = (
        filter_cohort_members(track_region_stats, study.in_origin())
        .dropna()
        .withColumn("peak_day", peak_day)
    )

    origin_peak_day = F.min(when(study.in_origin(), col("peak_day"))).over(
        Window.partitionBy("track_id")
    )
    return peaks.select(
        "track_id",
        "region",
        shiftright("peak", _DAY_BITS).cast("int").alias("best_rank"),
        "peak_day",
        datediff("peak_day", "first_day").alias("days_to_peak"),
        datediff("peak_day", origin_peak_day).alias("days_after_origin"),
    )


def compute_viral_conversion(charts: DataFrame) -> DataFrame:
    """Compute the viral-to-top-chart conversion rate and mean lead time per region.

    Only tracks that entered a viral chart before any top chart in the region are included.
    """
    first_day_aggregates = (
        F.min(when(col("chart").startswith(prefix), col("day"))).alias(name)
        for name, prefix in (("viral_day", VIRAL_LIST), ("top_day", TOP_LIST))
    )
    entry_dates = (
        chart_entries(charts).groupBy("track_id", "region").agg(*first_day_aggregates)
    )
    viral_first = entry_dates.where(
        "viral_day IS NOT NULL AND (top_day IS NULL OR viral_day < top_day)"
    )
    return viral_first.groupBy("region").agg(
        count("*").alias("viral_first"),
        count("top_day").alias("converted"),
        (count("top_day") / count("*")).alias("conversion_rate"),
        avg(datediff("top_day", "viral_day")).alias("mean_lead_days"),
    )


def fit_rank_stream_curve(
    charts: DataFrame, min_rows: int = MIN_REGION_ROWS
) -> DataFrame:
    """Fit the power law ``streams = top_streams * rank ^ exponent`` per region, chart and year.

    The log-log regression estimates the streams for a given rank in each market, which can be used to impute
    missing streams. The fit is null for a chart with only one distinct rank.
    """
    rows = filter_dated_rows(charts.where(col("chart").isNotNull()), "rank", "streams")
    log_points = rows.where((col("rank") >= 1) & has_positive_streams()).withColumns(
        {"x": log("rank"), "y": log("streams")}
    )
    exponent = try_divide(covar_pop("x", "y"), variance("x"))
    chart_fits = log_points.groupBy(
        "region", "chart", year("day").alias("chart_year")
    ).agg(
        count("*").alias("row_count"),
        exp(avg("y") - exponent * avg("x")).alias("top_streams"),
        exponent.alias("exponent"),
        (correlation("x", "y") ** 2).alias("r_squared"),
    )
    return chart_fits.where(col("row_count") >= min_rows)
