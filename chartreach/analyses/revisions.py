"""Preview the changes a new export or update feed would make before it is applied."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    lag,
    lit,
    struct,
    zeroifnull,
)

from chartreach.analyses.audio import (
    filter_complete_features,
    deduplicate_audio_features,
)
from chartreach.analyses.entries import (
    CHART_KEY,
    filter_dated_rows,
    has_chart_key,
    with_parsed_columns,
)
from chartreach.functions.dates import month_key, utc_date
from chartreach.operators.joins import join_lookup
from chartreach.schemas import AUDIO_VALUES, CHART_COLUMNS
from chartreach.sources.monthly import MONTH, clean_dates
from chartreach.sources.scratch import materialize


def compute_reexport_changes(charts: DataFrame, reexport: DataFrame) -> DataFrame:
    """Count added, withdrawn, revised and unchanged entries per region for each month a re-export covers.

    An entry is a track's rows on one chart and day, with dates parsed as in the monthly split. Loading
    overwrites whole months, so a high withdrawal count indicates a truncated export.
    """
    new = clean_dates(reexport)
    # Distinct months are few enough to collect. Filtering on their years lets the scan skip most of the original export.
    months = [row[MONTH] for row in new.select(MONTH).distinct().collect()]
    year_filters = (
        col("chart_date").startswith(year)
        for year in sorted({month[:4] for month in months})
    )
    old = clean_dates(charts.where(reduce(or_, year_filters, lit(False)))).where(
        col(MONTH).isin(months)
    )

    old_rows = col("old_rows")
    new_rows = col("new_rows")
    differs = col("differs")
    combined = old.withColumn("is_new", lit(False)).unionByName(
        new.withColumn("is_new", lit(True))
    )
    row_counts = combined.groupBy(MONTH, *CHART_COLUMNS).agg(
        count_if(~col("is_new")).alias("old_rows"), count_if("is_new").alias("new_rows")
    )
    entries = with_parsed_columns(row_counts, "track_id", "streams").groupBy(
        MONTH, "region", "chart", "chart_date", "track_id"
    )
    entries = entries.agg(
        F.sum(old_rows).alias("old_rows"),
        F.sum(new_rows).alias("new_rows"),
        bool_or(old_rows != new_rows).alias("differs"),
        F.sum((new_rows - old_rows) * col("streams")).alias("stream_change"),
    )
    return entries.groupBy(MONTH, "region").agg(
        count_if(old_rows == 0).alias("added"),
        count_if(new_rows == 0).alias("withdrawn"),
        count_if(differs & (old_rows > 0) & (new_rows > 0)).alias("revised"),
        count_if(~differs).alias("unchanged"),
        zeroifnull(F.sum("stream_change")).alias("stream_change"),
    )


def compute_feature_drift(features: DataFrame, updates: DataFrame) -> DataFrame:
    """Measure drift per audio feature between the stored and latest values of catalogue tracks.

    A ``mean_change`` far from 0 suggests the measurement method changed, in which case saved style models need refitting.
    """
    latest_update = F.max(struct("received_at", "update_id", *AUDIO_VALUES)).alias(
        "newest"
    )
    updated_tracks = (
        filter_complete_features(updates)
        .groupBy("track_id")
        .agg(latest_update)
        .join(deduplicate_audio_features(features), "track_id")
    )
    deltas = updated_tracks.select(
        *((col("newest")[name] - col(name)).alias(name) for name in AUDIO_VALUES)
    )
    by_feature = deltas.unpivot([], None, "feature", "change").groupBy("feature")
    return by_feature.agg(
        count("*").alias("track_count"),
        count_if(col("change") != 0).alias("changed_tracks"),
        avg("change").alias("mean_change"),
        avg(F.abs("change")).alias("mean_abs_change"),
        F.max(F.abs("change")).alias("max_abs_change"),
    )


def build_revision_history(charts: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each region's monthly ``row_count`` and ``total_streams`` as of each UTC day they were corrected.

    Historical snapshots are never built. Each day's latest update to a chart row contributes a delta from the
    previous version, and cumulative sums of the deltas give the as-of totals. Window partitions hold one row per day.
    """
    valid_updates = with_parsed_columns(updates, "day", "track_id", "streams").where(
        has_chart_key()
    )
    distinct_updates = valid_updates.select(
        *CHART_KEY, "received_at", "update_id", "streams"
    ).distinct()
    versions = distinct_updates.groupBy(
        *CHART_KEY, utc_date("received_at").alias("received_day")
    ).agg(
        count("*").alias("updates"),
        lit(1).cast("long").alias("rows"),
        zeroifnull(
            F.max(struct("received_at", "update_id", "streams"))["streams"]
        ).alias("streams"),
    )
    versions = materialize(
        versions.withColumns({MONTH: month_key("day"), "entry": struct(*CHART_KEY)}),
        "versions",
    )

    # Rows with no matching update get a null entry, so they are aggregated by region and month only.
    updated_keys = versions.select(*CHART_KEY, "entry").distinct()
    rows = join_lookup(
        filter_dated_rows(charts, "track_id", "streams"),
        updated_keys,
        CHART_KEY,
        "left",
        ["streams"],
    )
    baseline = rows.groupBy("region", month_key("day").alias(MONTH), "entry")
    baseline = baseline.agg(
        count("*").alias("rows"), zeroifnull(F.sum("streams")).alias("streams")
    )

    entry_window = Window.partitionBy("region", MONTH, "entry").orderBy("received_day")
    delta_columns = {
        name: col(name) - lag(name, default=0).over(entry_window)
        for name in ("rows", "streams")
    }
    deltas = versions.unionByName(baseline, allowMissingColumns=True).withColumns(
        delta_columns
    )
    daily_deltas = deltas.groupBy("region", MONTH, "received_day")
    daily_deltas = daily_deltas.agg(
        *(F.sum(name).alias(name) for name in ("updates", "rows", "streams"))
    )
    cumulative_window = Window.partitionBy("region", MONTH).orderBy("received_day")
    history = daily_deltas.select(
        "region",
        MONTH,
        "received_day",
        "updates",
        F.sum("rows").over(cumulative_window).alias("row_count"),
        F.sum("streams").over(cumulative_window).alias("total_streams"),
        col("streams").alias("streams_change"),
    )
    return history.where(col("received_day").isNotNull())
