"""Chart longevity analyses that extend the basic first-to-last-date span.

Window functions run over pre-aggregated days or durations, so partition sizes are bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    first,
    floor,
    lag,
    lead,
    lit,
    nullif,
    product,
    row_number,
    struct,
    when,
    year,
)

from chartreach.analyses.cohort import Cohort, get_cohort_keys, is_cohort_member
from chartreach.analyses.entries import (
    chart_entries,
    filter_year,
    has_track_id,
    cast_chart_columns,
    has_positive_streams,
    with_parsed_columns,
)
from chartreach.analyses.questions import (
    MIN_SPAN_ENTRIES,
    mean_span_aggregates,
    compute_regional_longevity,
)
from chartreach.functions.dates import span_days
from chartreach.functions.parsing import extract_track_id, parse_integer
from chartreach.operators.cooccurrence import PRESENT, cross_products
from chartreach.operators.daily import aggregate_daily
from chartreach.operators.ranking import exact_median
from chartreach.study import DEFAULT_STUDY, Study


def compute_yearly_spans(charts: DataFrame) -> DataFrame:
    """Compute the first and last day, span in days and entry count per year, track and region."""
    entries = chart_entries(charts).withColumn("chart_year", year("day"))
    return entries.groupBy("chart_year", "track_id", "region").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        span_days("day").alias("chart_days"),
        count("*").alias("chart_entries"),
    )


def has_min_span_entries() -> Column:
    """Return a predicate for ``compute_yearly_spans`` rows that have enough entries to form a valid span."""
    return col("chart_entries") >= MIN_SPAN_ENTRIES


def compute_longevity_by_origin_and_year(charts: DataFrame) -> DataFrame:
    """Compute regional longevity (question 1) for every origin market and year, ignoring features and titles."""
    # Any chart entry makes a region an origin of the track, but only valid spans count towards the means.
    span_flag = has_min_span_entries().cast("int")
    measures = {
        "spans": span_flag,
        "days": span_flag * col("chart_days"),
        "entries": span_flag * col("chart_entries"),
    }
    column_pairs = {name: (PRESENT, name) for name in measures}
    totals = cross_products(
        compute_yearly_spans(charts).withColumns(measures),
        "track_id",
        "region",
        column_pairs,
        by=["chart_year"],
    )
    return totals.where(col("spans") > 0).select(
        "chart_year",
        col("a").alias("origin"),
        col("b").alias("region"),
        (col("days") / col("spans")).alias("avg_chart_days"),
        (col("entries") / col("spans")).alias("avg_chart_entries"),
        col("spans").cast("long").alias("track_count"),
    )


def compute_listed_track_longevity(
    charts: DataFrame, track_urls: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute regional longevity (question 1) for a curated list of track URLs instead of a market's cohort."""
    spans = compute_yearly_spans(filter_year(charts, study)).where(
        has_min_span_entries()
    )
    track_ids = track_urls.select(extract_track_id().alias("track_id")).distinct()
    return compute_regional_longevity(spans.join(track_ids, "track_id", "left_semi"))


def compute_longevity_by_release_age(cohort: Cohort) -> DataFrame:
    """Compute regional longevity (question 1) by release age.

    Tracks released during the study year had less time to chart. A track's release year is the earliest
    four-digit ``song_year`` among its complete catalogue rows.
    """
    release_year = parse_integer("song_year", "int")
    spans = cohort.totals(
        ["title", "region"],
        {"chart_entries": count("*")},
        {"chart_days": span_days("chart_date")},
        catalogue={
            "age": cohort.study.year - F.min(when(release_year >= 1000, release_year))
        },
    )
    age = col("age")
    release_age = (
        when(age <= 0, "new")
        .when(age == 1, "last_year")
        .when(age > 1, "older")
        .otherwise("unknown")
    )
    groups = spans.where(has_min_span_entries()).groupBy(
        release_age.alias("release_age"), "region"
    )
    return groups.agg(*mean_span_aggregates(), count("*").alias("track_count"))


def compute_song_longevity(
    charts: DataFrame, songs: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute regional longevity (question 1) at song level, so a re-release extends the existing span.

    ``songs`` maps each ``track_id`` to a ``song_id``. A song is in the cohort if any of its releases is.
    ``merged_songs`` counts the spans that include more than one release.
    """
    release_spans = cast_chart_columns(
        filter_year(charts, study).where(col("region").isNotNull())
    ).groupBy("track_id", "region")
    release_spans = release_spans.agg(
        F.min("chart_date").alias("first_day"),
        F.max("chart_date").alias("last_day"),
        count("chart_date").alias("entries"),
    )
    song_spans = release_spans.join(songs, "track_id").groupBy("song_id", "region")
    song_spans = song_spans.agg(
        datediff(F.max("last_day"), F.min("first_day")).alias("chart_days"),
        F.sum("entries").alias("chart_entries"),
        count("first_day").alias("releases"),
    )
    cohort_spans = song_spans.withColumn(
        "member", is_cohort_member(study.in_origin(), "song_id")
    ).where(col("member") & has_min_span_entries())
    region_stats = cohort_spans.groupBy("region").agg(
        *mean_span_aggregates(),
        count("*").alias("song_count"),
        count_if(col("releases") > 1).alias("merged_songs"),
    )
    return region_stats.orderBy(desc("avg_chart_days"), "region")


def find_chart_streaks(charts: DataFrame) -> DataFrame:
    """Find streaks of consecutive chart days per track and region, with the best rank and preceding gap of each."""
    # A day without a valid rank still continues a streak, so use a sentinel greater than any real rank.
    sentinel_rank = lit(2**31)
    rank = when(col("rank") >= 1, col("rank")).otherwise(sentinel_rank)
    daily_ranks = aggregate_daily(
        chart_entries(charts, "rank").withColumn("rank", rank),
        ["track_id", "region"],
        "rank",
        "min",
    )
    track_region_window = Window.partitionBy("track_id", "region")
    # Gaps and islands: the date minus its row number is constant within a streak.
    streak_key = date_sub("day", row_number().over(track_region_window.orderBy("day")))
    streaks = (
        daily_ranks.withColumn("run", streak_key)
        .groupBy("track_id", "region", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.min("rank").alias("best_rank"),
        )
    )
    streak_window = track_region_window.orderBy("first_day")
    return streaks.select(
        "track_id",
        "region",
        row_number().over(streak_window).alias("streak_number"),
        "first_day",
        "last_day",
        (datediff("last_day", "first_day") + 1).alias("streak_days"),
        nullif("best_rank", sentinel_rank).cast("int").alias("best_rank"),
        (datediff("first_day", lag("last_day").over(streak_window)) - 1).alias(
            "days_away"
        ),
    )


def chart_survival(spans: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Estimate Kaplan-Meier curves of the cohort's spans per region. Spans reaching year end are right-censored."""
    is_censored = col("last_day") == study.last_day
    durations = spans.groupBy(
        "region", datediff("last_day", "first_day").alias("duration_days")
    )
    durations = durations.agg(
        count_if(~is_censored).alias("ended"), count_if(is_censored).alias("censored")
    )
    region_window = Window.partitionBy("region")
    at_risk = F.sum(col("ended") + col("censored")).over(
        region_window.orderBy(desc("duration_days"))
    )
    survival = product(1 - col("ended") / col("at_risk")).over(
        region_window.orderBy("duration_days")
    )
    return durations.withColumn("at_risk", at_risk).select(
        "region",
        "duration_days",
        "at_risk",
        "ended",
        "censored",
        survival.alias("survival"),
    )


def compute_stream_decay_curve(
    charts: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute cohort track retention and the median ratio of streams to week 0, per region and week since entry."""
    entries = chart_entries(filter_year(charts, study), "streams").where(
        has_positive_streams()
    )
    daily_streams = aggregate_daily(entries, ["track_id", "region"], "streams", "sum")
    track_region_window = Window.partitionBy("track_id", "region")
    week = floor(datediff("day", F.min("day").over(track_region_window)) / 7).cast(
        "int"
    )
    weekly_streams = (
        daily_streams.withColumn("week", week)
        .groupBy("track_id", "region", "week")
        .agg(F.sum("streams").alias("streams"))
    )
    ratios = weekly_streams.withColumn(
        "ratio",
        col("streams") / first("streams").over(track_region_window.orderBy("week")),
    )

    curve = exact_median(
        ratios.join(get_cohort_keys(charts, study), "track_id", "left_semi"),
        ["region", "week"],
        "ratio",
    )
    initial_count = first("count").over(Window.partitionBy("region").orderBy("week"))
    return curve.select(
        "region",
        "week",
        col("count").alias("track_count"),
        (col("count") / initial_count).alias("retention"),
        col("median").alias("median_ratio"),
    )


def build_track_title_history(charts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of track titles, using each track's most frequent title per day."""
    rows = with_parsed_columns(
        charts.where(col("title").isNotNull()), "track_id", "day"
    )
    title_counts = (
        rows.where(has_track_id() & col("day").isNotNull())
        .groupBy("track_id", "day", "title")
        .count()
    )
    most_frequent_title = F.min(struct(-col("count"), "title"))["title"]
    daily_titles = title_counts.groupBy("track_id", "day").agg(
        most_frequent_title.alias("title")
    )

    track_window = Window.partitionBy("track_id")
    title_changed = ~col("title").eqNullSafe(
        lag("title").over(track_window.orderBy("day"))
    )
    versions = (
        daily_titles.withColumn("retitled", title_changed)
        .withColumn(
            "version",
            count_if("retitled").over(track_window.orderBy("day")).cast("int"),
        )
        .groupBy("track_id", "version", "title")
        .agg(F.min("day").alias("valid_from"), count("*").alias("charted_days"))
    )
    valid_to = (
        lead("valid_from").over(track_window.orderBy("version")).alias("valid_to")
    )
    return versions.select(
        "track_id", "version", "title", "valid_from", valid_to, "charted_days"
    )
