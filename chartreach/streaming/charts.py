"""Streaming jobs over raw chart rows."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    datediff,
    get,
    inline,
    sort_array,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from chartreach.analyses.consumption import compute_monthly_totals
from chartreach.analyses.entries import filter_dated_rows, get_first_entry_dates
from chartreach.analyses.longevity import has_min_span_entries, compute_yearly_spans
from chartreach.analyses.questions import MIN_WIDE_REACH_REGIONS
from chartreach.functions.dates import week_start
from chartreach.functions.text import row_fingerprint
from chartreach.operators.duplicates import deduplicate_stream
from chartreach.schemas import CHART_COLUMNS
from chartreach.sources.delimited import CSV_OPTIONS, RECORDS_PER_FILE
from chartreach.sources.filesystem import join_path
from chartreach.sources.monthly import MONTH, OPEN_MONTHS, clean_dates, read_months
from chartreach.sources.partitioned import with_concurrent_writers
from chartreach.sources.scratch import materialize, scratch_scope
from chartreach.sources.stored import KeyedTable
from chartreach.sources.tables import small_table
from chartreach.streaming.job import AggregateJob, StreamJob


class MonthSplit(StreamJob):
    """Writes incoming rows to a CSV archive partitioned by month.

    Spark's file sink logs the files of each committed batch, and readers of the directory see only those.
    As in ``split_by_month``, each task writes its own files per month, without a shuffle or sort. This needs a
    cloned session, so monitor the query through the handle returned by ``start`` rather than ``spark.streams``.
    """

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        writer = (
            with_concurrent_writers(clean_dates(stream), OPEN_MONTHS)
            .writeStream.format("csv")
            .partitionBy(MONTH)
        )
        return {
            "months": writer.options(
                **CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE, path=self.archive
            )
        }

    @property
    def archive(self) -> str:
        return join_path(self.folder, "months")

    def result(self) -> DataFrame:
        return compute_monthly_totals(read_months(self.spark, self.archive))


class ChartSpans(AggregateJob):
    """Maintains each track's chart span per region and year."""

    key = ("chart_year", "track_id", "region")

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return compute_yearly_spans(stream).where(has_min_span_entries())


class WeeklyStreams(AggregateJob):
    """Aggregates streams by region and chart week, deduplicating redelivered rows however late they arrive."""

    key = ("region", "week_start")

    def aggregate(self, stream: DataFrame) -> DataFrame:
        dated_df = filter_dated_rows(
            stream.withColumn("content", row_fingerprint(CHART_COLUMNS)), "streams"
        )
        projected_df = dated_df.select(
            "content.*", "region", week_start("day").alias("week_start"), "streams"
        )
        grouped = deduplicate_stream(projected_df, ["high", "low"]).groupBy(*self.key)
        return grouped.agg(
            count("*").alias("row_count"),
            F.sum("streams").alias("total_streams"),
            F.max("streams").alias("peak_streams"),
        )


class WideReachAlerts(StreamJob):
    """Flags each track once it has charted in enough regions, and updates the alert when late data arrives.

    Only a track's earliest regions are stored. An evicted region can only re-enter with an earlier date
    than before, so no other state is needed, and batch processing is idempotent.
    """

    @cached_property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            join_path(self.folder, "table"),
            ["track_id"],
            expire_after=self.expire_after,
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        self.table.create_if_missing(
            _build_alerts(
                get_first_entry_dates(small_table(self.spark, [], stream.schema))
            ).schema
        )
        # Column pruning does not apply through foreachBatch, so select the required columns up front.
        return {
            "table": stream.select(
                "url", "chart_date", "region"
            ).writeStream.foreachBatch(self.apply_batch)
        }

    def apply_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            entries_df = materialize(get_first_entry_dates(batch_df), "arrivals")
            existing_df = self.table.read_keys(entries_df.select("track_id")).select(
                "track_id", inline("earliest")
            )
            grouped = entries_df.unionByName(existing_df).groupBy("track_id", "region")
            self.table.upsert(
                _build_alerts(grouped.agg(F.min("first_day").alias("first_day")))
            )

    def result(self) -> DataFrame:
        return self.table.read().where(col("reached_day").isNotNull()).drop("earliest")


def _build_alerts(entries_df: DataFrame) -> DataFrame:
    """Return each track's ``earliest`` regions and its alert, which is null below the region threshold."""
    ordered = sort_array(collect_list(struct("first_day", "region")))
    tracks_df = entries_df.groupBy("track_id").agg(
        F.slice(ordered, 1, MIN_WIDE_REACH_REGIONS).alias("earliest")
    )
    first_entry = get("earliest", 0)
    threshold_entry = get("earliest", MIN_WIDE_REACH_REGIONS - 1)
    return tracks_df.select(
        "track_id",
        "earliest",
        first_entry["first_day"].alias("first_day"),
        threshold_entry["region"].alias("fifth_region"),
        threshold_entry["first_day"].alias("reached_day"),
        datediff(threshold_entry["first_day"], first_entry["first_day"]).alias(
            "days_to_reach"
        ),
    )
