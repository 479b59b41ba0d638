"""Streaming volume analyses by track, region and time period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    lag,
    lit,
    min_by,
    row_number,
    sqrt,
    trunc,
    try_divide,
    unix_date,
    when,
)

from chartreach.analyses.cohort import Cohort, get_cohort_keys, is_cohort_member
from chartreach.analyses.entries import (
    chart_entries,
    count_distinct_tracks,
    filter_year,
    has_track_id,
    positive_streams,
    cast_chart_columns,
    has_positive_streams,
)
from chartreach.analyses.questions import MIN_WIDE_REACH_REGIONS
from chartreach.functions.dates import count_distinct_days_in_month, month_key
from chartreach.functions.statistics import (
    deviation,
    mean,
    sum_where,
    variance,
    varies,
    weighted_mean,
)
from chartreach.functions.text import is_global_region
from chartreach.operators.daily import aggregate_daily
from chartreach.operators.ranking import top_k_per_group
from chartreach.schemas import STYLE_VALUES
from chartreach.study import DEFAULT_STUDY, Study


def compute_monthly_totals(monthly_charts: DataFrame) -> DataFrame:
    """Compute row, day and track counts and total streams for each month of the chart archive."""
    return (
        cast_chart_columns(monthly_charts)
        .groupBy("ym")
        .agg(
            count("*").alias("row_count"),
            count_distinct_days_in_month("chart_date").alias("day_count"),
            count_distinct_tracks().alias("track_count"),
            F.sum("streams").alias("total_streams"),
        )
    )


def compute_monthly_weighted_profile(cohort: Cohort) -> DataFrame:
    """Compute the stream-weighted mean of each style feature by region and month."""
    feature_means = {name: mean(name) for name in STYLE_VALUES}
    tracks = cohort.totals(
        ["region", "month"],
        {"streams": F.sum(positive_streams())},
        catalogue=feature_means,
    )
    streamed_tracks = tracks.dropna(subset=["region", "month", "streams"])
    return streamed_tracks.groupBy("region", month_key("month").alias("ym")).agg(
        F.sum("streams").alias("total_streams"),
        count("*").alias("track_count"),
        *(weighted_mean(name, "streams").alias(name) for name in STYLE_VALUES),
    )


def compute_country_total_concentration(
    cohort: Cohort, min_regions: int = MIN_WIDE_REACH_REGIONS
) -> DataFrame:
    """Measure the concentration of each widely charted track's total streams across countries."""
    totals = cohort.totals(["region"], {"streams": F.sum(positive_streams())}).where(
        has_positive_streams() & ~is_global_region()
    )
    # Derive the Gini coefficient's sum of pairwise differences from each total's descending rank.
    rank = row_number().over(
        Window.partitionBy("track_id").orderBy(desc("streams"), "region")
    )
    gini_weight = count("*").over(Window.partitionBy("track_id")) + 1 - 2 * rank
    tracks = totals.withColumns(
        {"place": rank, "lead": gini_weight.cast("double")}
    ).groupBy("track_id")
    return tracks.agg(
        count("*").alias("country_count"),
        F.sum("streams").alias("total_streams"),
        (deviation("streams") / avg("streams")).alias("cv"),
        (avg(col("lead") * col("streams")) / F.sum("streams")).alias("gini"),
        min_by("region", "place").alias("top_region"),
        (F.max("streams") / F.sum("streams")).alias("top_share"),
    ).where(col("country_count") >= min_regions)


def decompose_stream_variance(
    cohort: Cohort, min_regions: int = MIN_WIDE_REACH_REGIONS
) -> DataFrame:
    """Decompose the variance of each widely charted track's daily streams. Question 4 uses only the total.

    ``regional_cv`` and ``temporal_cv`` are the between-country and within-country coefficients of variation.
    ``regional_share`` is the between-country share of the total variance.
    """
    stream_aggs = {"level": mean("streams"), "variance": variance("streams")}
    region_stats = cohort.totals(["region"], {"rows": count("streams")}, stream_aggs)
    country_stats = region_stats.where((col("rows") > 0) & ~is_global_region())

    track_window = Window.partitionBy("track_id")
    overall_mean = F.sum(col("rows") * col("level")).over(track_window) / F.sum(
        "rows"
    ).over(track_window)
    tracks = country_stats.withColumn(
        "squared_gap", (col("level") - overall_mean) ** 2
    ).groupBy("track_id")
    tracks = tracks.agg(
        count("*").alias("country_count"),
        weighted_mean("level", "rows").alias("level"),
        when(varies("level"), weighted_mean("squared_gap", "rows"))
        .otherwise(0.0)
        .alias("between"),
        weighted_mean("variance", "rows").alias("within"),
    )
    return tracks.where(col("country_count") >= min_regions).select(
        "track_id",
        "country_count",
        try_divide(sqrt("between"), "level").alias("regional_cv"),
        try_divide(sqrt("within"), "level").alias("temporal_cv"),
        try_divide("between", col("between") + col("within")).alias("regional_share"),
    )


def cohort_stream_share(charts: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Compute the cohort's share of all charted streams by region and month, with the previous month's share."""
    monthly_shares = (
        cast_chart_columns(filter_year(charts, study))
        .groupBy("track_id", "region", trunc("chart_date", "month").alias("month"))
        .agg(F.sum(positive_streams()).alias("streams"))
        .withColumn("in_cohort", is_cohort_member(study.in_origin()) & has_track_id())
        .dropna(subset=["region", "month", "streams"])
        .groupBy("region", "month")
        .agg(
            sum_where(col("in_cohort"), "streams").alias("cohort_streams"),
            F.sum("streams").alias("all_streams"),
        )
        .withColumn("share", col("cohort_streams") / col("all_streams"))
    )
    window = Window.partitionBy("region").orderBy("month")
    previous_share = when(
        lag("month").over(window) == add_months("month", -1), lag("share").over(window)
    )
    measures = (
        "cohort_streams",
        "all_streams",
        "share",
        previous_share.alias("previous_share"),
    )
    return monthly_shares.select("region", month_key("month").alias("ym"), *measures)


def build_cohort_stream_cube(cohort: Cohort) -> DataFrame:
    """Build a cube of row counts, track counts and streams by region, month and chart, with all subtotals.

    ``level`` is the grouping id: a bitmask of the rolled-up dimensions (region = 4, month = 2, chart = 1).
    The cube expands its input eightfold, so the input is pre-aggregated to one row per track and cell.
    """
    track_totals = cohort.totals(
        ["region", "month", "chart"], {"rows": count("*"), "streams": F.sum("streams")}
    )
    cube = track_totals.withColumn("ym", month_key("month")).cube(
        "region", "ym", "chart"
    )
    return cube.agg(
        grouping_id().cast("int").alias("level"),
        F.sum("rows").alias("row_count"),
        count_distinct("track_id").alias("track_count"),
        F.sum("streams").alias("total_streams"),
    ).select(
        "level", "region", "ym", "chart", "row_count", "track_count", "total_streams"
    )


def top_tracks_by_region_month(
    charts: DataFrame, study: Study = DEFAULT_STUDY, top_k: int = 10
) -> DataFrame:
    """Return the ``top_k`` most streamed tracks per region and month, flagging cohort members."""
    totals = (
        chart_entries(charts, "streams")
        .where(has_positive_streams())
        .groupBy("region", trunc("day", "month").alias("month"), "track_id")
        .agg(
            F.sum("streams").alias("total_streams"),
            count_distinct_days_in_month("day").alias("charted_days"),
        )
    )
    top_tracks = top_k_per_group(
        totals, ["region", "month"], [desc("total_streams"), "track_id"], top_k
    )
    members = get_cohort_keys(charts, study).withColumn("in_cohort", lit(True))
    flagged = top_tracks.join(members, "track_id", "left").fillna({"in_cohort": False})
    return flagged.select(
        "region",
        month_key("month").alias("ym"),
        "position",
        "track_id",
        "total_streams",
        "charted_days",
        "in_cohort",
    )


def detect_stream_surges(
    charts: DataFrame, factor: float = 2.0, window_days: int = 7, min_days: int = 4
) -> DataFrame:
    """Find the days on which a track's streams on a chart are at least ``factor`` times their trailing mean."""
    series_keys = ["track_id", "region", "chart"]
    entries = chart_entries(charts.where(col("chart").isNotNull()), "streams").where(
        has_positive_streams()
    )
    daily = aggregate_daily(entries, series_keys, "streams", "max").withColumnRenamed(
        "day", "chart_date"
    )

    trailing_window = (
        Window.partitionBy(*series_keys)
        .orderBy("day_number")
        .rangeBetween(-window_days, -1)
    )
    daily = daily.withColumn("day_number", unix_date("chart_date")).withColumns(
        {
            "baseline_days": count("*").over(trailing_window),
            "recent": F.sum(col("streams").cast("double")).over(trailing_window),
        }
    )
    streams = col("streams").cast("double")
    baseline_days = col("baseline_days")
    baseline = col("recent") / baseline_days
    return daily.where(
        (baseline_days >= min_days)
        & (streams * baseline_days >= factor * col("recent"))
    ).select(
        *series_keys,
        "chart_date",
        "streams",
        baseline_days.cast("int").alias("baseline_days"),
        baseline.alias("baseline"),
        (streams / baseline).alias("ratio"),
    )
