"""Data quality checks on the raw inputs, and reports on the rows dropped during preparation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    lit,
    spark_partition_id,
    trunc,
    unix_date,
    when,
)

from chartreach.analyses.audio import compute_catalogue_coverage, has_all_audio_features
from chartreach.analyses.cohort import is_cohort_member
from chartreach.analyses.entries import (
    chart_entries,
    filter_dated_rows,
    count_distinct_tracks,
    filter_year,
    has_track_id,
    with_parsed_columns,
)
from chartreach.functions.dates import encode_day_bitmask, decode_day_bitmask
from chartreach.functions.parsing import (
    extract_track_id,
    parse_date,
    parse_decimal,
    parse_rank,
    parse_streams,
)
from chartreach.functions.statistics import sum_where
from chartreach.operators.duplicates import (
    mark_duplicate_rows,
    mark_duplicate_keys,
    find_duplicate_candidates,
)
from chartreach.parallelism import block_count
from chartreach.schemas import AUDIO_VALUES, CHART_COLUMNS
from chartreach.study import DEFAULT_STUDY, Study

# Composite key that identifies a single value in a published result.
MEASURE_KEY = ("result", "region", "track_id", "title", "measure")
# Average number of chart rows per task in the trend audit.
AUDITED_PER_TASK = 500_000


def get_chart_rules() -> dict[str, Column]:
    """Map each chart validation rule to the condition that a valid row must satisfy."""
    return {
        "bad_date": parse_date().isNotNull(),
        "no_track_id": extract_track_id() != "",
        "no_region": col("region").isNotNull(),
        "bad_rank": parse_rank().between(1, 200),
        "bad_streams": col("streams").isNull() | (parse_streams() >= 0),
        "repeated_row": ~col("is_repeat"),
    }


def get_feature_rules() -> dict[str, Column]:
    """Map each catalogue validation rule to the condition that a valid row must satisfy."""
    return {
        "no_id": col("id").isNotNull(),
        "bad_audio": has_all_audio_features(),
        "repeated_id": ~col("is_repeat"),
    }


def validate_charts(charts: DataFrame) -> DataFrame:
    """Return all chart rows with an added ``broken_rules`` column listing the failed validation rules."""
    return _apply_rules(mark_duplicate_rows(charts), get_chart_rules())


def validate_features(features: DataFrame) -> DataFrame:
    """Return all catalogue rows with an added ``broken_rules`` column listing the failed validation rules.

    Among rows sharing an id, the one with the canonical audio features ranks first and the rest are duplicates.
    """
    dedup_order = [
        ~has_all_audio_features(),
        *(parse_decimal(name) for name in AUDIO_VALUES),
    ]
    return _apply_rules(
        mark_duplicate_keys(features, "id", dedup_order), get_feature_rules()
    )


def _apply_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    failed_rules = array_remove(
        array(
            *(when(condition, "").otherwise(name) for name, condition in rules.items())
        ),
        "",
    )
    return df.withColumn("broken_rules", failed_rules).drop("is_repeat")


def cohort_funnel(
    charts: DataFrame, features: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count the chart rows remaining after each preparation step, per region."""
    study_year_track_id = when(study.in_year(), extract_track_id()).alias("track_id")
    counts = charts.groupBy(study_year_track_id, "region")
    counts = counts.agg(
        count("*").alias("all_rows"), count_if(study.in_year()).alias("year_rows")
    )
    is_member = col("track_id").isNotNull() & is_cohort_member(study.in_origin())
    tracks = counts.withColumn("member", is_member).join(
        compute_catalogue_coverage(features), "track_id", "left"
    )

    is_member = col("member")
    complete_copies = col("complete_copies")
    region_groups = tracks.withColumn(
        "pairs", col("year_rows") * complete_copies
    ).groupBy("region")
    return region_groups.agg(
        F.sum("all_rows").alias("all_rows"),
        F.sum("year_rows").alias("year_rows"),
        sum_where(is_member, "year_rows").alias("cohort_rows"),
        sum_where(is_member & complete_copies.isNotNull(), "year_rows").alias(
            "matched_rows"
        ),
        sum_where(is_member & (complete_copies > 0), "year_rows").alias(
            "complete_rows"
        ),
        sum_where(is_member, "pairs").alias("joined_rows"),
    )


def find_tracks_missing_features(
    charts: DataFrame, features: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find cohort tracks dropped by the feature join, with the reason and the affected row and stream counts."""
    rows = with_parsed_columns(filter_year(charts, study), "track_id", "streams").where(
        has_track_id()
    )
    track_region_stats = rows.groupBy("track_id", "region").agg(
        count("*").alias("rows"), F.sum("streams").alias("streams")
    )
    track_stats = track_region_stats.groupBy("track_id").agg(
        bool_or(study.in_origin()).alias("member"),
        F.sum("rows").alias("lost_rows"),
        count("region").alias("region_count"),
        F.sum("streams").alias("lost_streams"),
    )
    complete_copies = col("complete_copies")
    reason = (
        when(complete_copies.isNull(), "absent")
        .when(complete_copies == 0, "incomplete")
        .alias("reason")
    )
    track_coverage = track_stats.where("member").join(
        compute_catalogue_coverage(features), "track_id", "left"
    )
    return track_coverage.select(
        "track_id", reason, "lost_rows", "region_count", "lost_streams"
    ).dropna(subset="reason")


def join_results(
    first: DataFrame, second: DataFrame, first_alias: str, second_alias: str
) -> DataFrame:
    """Align two long-format results on ``MEASURE_KEY``. ``first_only`` and ``second_only`` flag unmatched keys."""
    combined = first.withColumn("is_first", lit(True)).unionByName(
        second.withColumn("is_first", lit(False))
    )
    is_first = col("is_first")
    return combined.groupBy(*MEASURE_KEY).agg(
        F.max(when(is_first, col("value"))).alias(first_alias),
        F.max(when(~is_first, col("value"))).alias(second_alias),
        bool_and(is_first).alias("first_only"),
        bool_and(~is_first).alias("second_only"),
    )


def reconcile_results(
    table_results: DataFrame, view_results: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Compare each result value from the joined table with the corresponding value from the catalog view."""
    table_results = table_results.replace("dance", "danceability", "measure")
    joined = join_results(table_results, view_results, "table_value", "view_value")
    table_value = col("table_value")
    view_value = col("view_value")
    is_close = F.abs(table_value - view_value) <= tolerance * greatest(
        lit(1.0), F.abs(table_value), F.abs(view_value)
    )
    status = (
        when(col("first_only"), "table_only")
        .when(col("second_only"), "view_only")
        .when(table_value.eqNullSafe(view_value) | is_close, "same")
        .otherwise("differs")
    )
    return joined.select(*MEASURE_KEY, table_value, view_value, status.alias("status"))


def chart_slot_conflicts(charts: DataFrame) -> DataFrame:
    """Find chart positions with multiple rows, classified as exact duplicates, restatements or track conflicts."""
    # Each date has only one string representation, so defer parsing until the few duplicate candidates are found.
    ranked = with_parsed_columns(charts, "rank").dropna(subset=["chart", "rank"])
    candidates = find_duplicate_candidates(
        ranked, ["chart_date", "region", "chart", "rank"]
    )
    distinct_rows = filter_dated_rows(
        candidates.groupBy(*CHART_COLUMNS, "rank").count(), "track_id"
    )
    position_counts = distinct_rows.groupBy("day", "region", "chart", "rank").agg(
        F.sum("count").alias("row_count"),
        count("*").alias("distinct_rows"),
        count_distinct_tracks().alias("track_count"),
    )
    conflict_type = (
        when(col("distinct_rows") == 1, "repeat")
        .when(col("track_count") > 1, "clash")
        .otherwise("restated")
    )
    conflicts = position_counts.where(col("row_count") > 1).withColumn(
        "kind", conflict_type
    )
    return conflicts.withColumnsRenamed({"day": "chart_date", "rank": "chart_rank"})


def find_chart_calendar_gaps(charts: DataFrame) -> DataFrame:
    """Find the missing date ranges between the first and last observed date of each region and chart.

    Dates are encoded as one bitmask per month, with one bit per day, to reduce shuffle size.
    """
    rows = filter_dated_rows(charts.where(col("chart").isNotNull())).withColumn(
        "month", trunc("day", "month")
    )
    monthly_bitmasks = rows.groupBy("region", "chart", "month").agg(
        encode_day_bitmask("day").alias("bits")
    )
    chart_dates = monthly_bitmasks.repartition("region", "chart").withColumn(
        "day", explode(decode_day_bitmask("month", "bits"))
    )
    previous_day = lag("day").over(Window.partitionBy("region", "chart").orderBy("day"))
    gap_bounds = date_add(previous_day, 1).alias("gap_start"), date_sub("day", 1).alias(
        "gap_end"
    )
    gaps = chart_dates.select("region", "chart", *gap_bounds)
    return gaps.withColumn("missing_days", datediff("gap_end", "gap_start") + 1).where(
        col("missing_days") > 0
    )


def audit_trend_labels(charts: DataFrame) -> DataFrame:
    """Cross-tabulate the publisher's trend labels against observed rank movements, per region.

    The grouping key is nearly unique, so rows are repartitioned to a fixed target size before aggregation.
    Duplicates are counted per input split, so a heavily duplicated row cannot skew a single task.
    """
    series_keys = ["track_id", "region", "chart"]
    num_partitions = block_count(charts.sparkSession, charts.count(), AUDITED_PER_TASK)
    entries = chart_entries(charts.where(col("chart").isNotNull()), "rank").where(
        col("rank") >= 1
    )
    entries = entries.withColumns(
        {"day_number": unix_date("day"), "split": spark_partition_id()}
    )
    group_keys = [*series_keys, "day_number", "trend", "split"]
    label_counts = (
        entries.select(*group_keys, "rank")
        .repartition(num_partitions, *group_keys)
        .groupBy(*group_keys)
    )
    label_counts = label_counts.agg(
        F.min("rank").alias("rank"), count("*").alias("rows")
    ).repartition(num_partitions, *series_keys)

    series_window = Window.partitionBy(*series_keys).orderBy("day_number")
    daily_ranks = label_counts.withColumns(
        {
            name: F.min("rank").over(series_window.rangeBetween(offset, offset))
            for name, offset in (("now", 0), ("before", -1))
        }
    )
    rank = col("now")
    previous_rank = col("before")
    movement = (
        when(previous_rank.isNull(), "NEW")
        .when(rank < previous_rank, "UP")
        .when(rank > previous_rank, "DOWN")
        .otherwise("SAME")
    )
    return daily_ranks.groupBy("region", "trend", movement.alias("move")).agg(
        F.sum("rows").alias("row_count")
    )
