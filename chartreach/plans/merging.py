"""Upsert correction feeds into the stored chart and feature tables using merge-on-read.

A merge only appends the latest update per key, so its cost scales with the feed. On read, updates replace the
base rows with the same key. Once they reach a threshold share of the table, they are compacted into it. Each
updated row keeps its update metadata, so merges are idempotent and independent of feed order and batching.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, expr, lit

from chartreach.analyses.audio import is_complete
from chartreach.analyses.entries import CHART_KEY, has_chart_key, with_parsed_columns
from chartreach.functions.dates import month_key
from chartreach.operators.joins import join_with_bloom_filter
from chartreach.operators.ranking import first_per_group
from chartreach.parallelism import run_concurrently
from chartreach.schemas import CHART_COLUMNS, FEATURE_COLUMNS, feed_schema, text_schema
from chartreach.sources.filesystem import join_path
from chartreach.sources.partitioned import limit_partitions_per_task
from chartreach.sources.scratch import materialize_with_stats, scratch_scope
from chartreach.sources.stored import PARTITION, REWRITE_SHARE, KeyedTable, StoredTable

UNDATED = "undated"
_BATCH = "merge_batch"


@dataclass(frozen=True)
class MergeRules:
    """Rules for merging a feed into a table. ``accepts`` and ``partition`` apply to the output of ``add_key``."""

    columns: tuple[str, ...]
    key: tuple[str, ...]
    add_key: Callable[[DataFrame], DataFrame]
    accepts: Callable[[], Column]
    by_month: bool = False

    def partition(self) -> Column:
        return month_partition("day") if self.by_month else lit("all")

    def accepted(self, updates: DataFrame) -> DataFrame:
        return self.add_key(updates).where(self.accepts())

    def rejected(self, updates: DataFrame) -> DataFrame:
        return (
            self.add_key(updates)
            .where(~self.accepts().eqNullSafe(True))
            .select(*updates.columns)
        )

    def latest(self, updates: DataFrame) -> DataFrame:
        """Return the latest update per key by ``received_at``, breaking ties by highest ``update_id``."""
        return first_per_group(
            updates, self.key, [desc("received_at"), desc("update_id")]
        )


def month_partition(day: str) -> Column:
    return coalesce(month_key(day), lit(UNDATED))


CHART_RULES = MergeRules(
    columns=CHART_COLUMNS,
    key=CHART_KEY,
    add_key=lambda rows: with_parsed_columns(rows, "day", "track_id"),
    accepts=has_chart_key,
    by_month=True,
)
# Reject updates with incomplete audio features so they never overwrite a valid row.
FEATURE_RULES = MergeRules(
    columns=FEATURE_COLUMNS,
    key=("id",),
    add_key=lambda rows: rows,
    accepts=is_complete,
)


class UpsertTable:
    """A stored raw table that supports full-row upserts and quarantines rejected updates."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: MergeRules,
        expire_after: float | None = None,
    ):
        self._spark = spark
        self._rules = rules
        self.stored = StoredTable(spark, join_path(path, "rows"), expire_after)
        self._quarantine = KeyedTable(
            spark,
            join_path(path, "quarantine"),
            ["update_id"],
            expire_after=expire_after,
        )

    def load(self, rows: DataFrame) -> None:
        """Overwrite the table from an export, discarding all corrections and clearing the quarantine."""
        null_metadata_exprs = (
            "bigint(NULL) AS update_id",
            "timestamp(NULL) AS received_at",
            f"bigint(NULL) AS {_BATCH}",
        )
        exported_rows = rows.select(
            *self._rules.columns, *map(expr, null_metadata_exprs)
        )
        self._quarantine.clear(feed_schema(text_schema(self._rules.columns)))
        self._overwrite(self._rules.add_key(self._arranged(exported_rows)))

    def merge(self, updates: DataFrame) -> None:
        """Replace all rows for each key with its latest valid update, and quarantine rejected updates."""
        if not updates.isEmpty():
            rejected = self._rules.rejected(updates).distinct()
            run_concurrently(
                self._spark,
                [
                    lambda: self._quarantine.upsert(rejected),
                    lambda: self._upsert(updates),
                ],
            )

    def read(self) -> DataFrame:
        """Return the raw columns plus ``update_id``, which is set only for rows from the feed."""
        return self.keyed_rows().select(*self._rules.columns, "update_id")

    def keyed_rows(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the current rows with their keys and update metadata, optionally limited to ``partitions``."""
        rules = self._rules
        is_update = col("update_id").isNotNull()
        base_rows, delta_rows = self.stored.read_apart(partitions)
        if not delta_rows.inputFiles():
            return base_rows
        if partitions is not None:
            delta_rows = delta_rows.where(rules.partition().isin(*partitions))
        updated_keys = materialize_with_stats(
            delta_rows.select(*rules.key).distinct(), "corrected"
        )
        unchanged_rows = join_with_bloom_filter(
            base_rows.where(~is_update),
            updated_keys,
            rules.key,
            "left_anti",
            rules.columns,
        )
        return unchanged_rows.unionByName(
            rules.latest(base_rows.where(is_update).unionByName(delta_rows))
        )

    def changes_after(self, batch: int) -> DataFrame:
        """Return the updates appended after ``batch`` in the table's current edition."""
        _, delta_rows = self.stored.read_apart(())
        return delta_rows.where(col(_BATCH) > batch)

    def rejected(self) -> DataFrame:
        """Return the quarantined updates, deduplicated."""
        return self._quarantine.read()

    def _upsert(self, updates: DataFrame) -> None:
        rules = self._rules
        batch = self.stored.last_batch() + 1
        self.stored.append(
            rules.latest(rules.accepted(updates)).withColumn(
                _BATCH, lit(batch).cast("long")
            ),
            batch,
        )
        self.stored.consolidate(reduce=rules.latest)
        if self.stored.appended_share() >= REWRITE_SHARE:
            with scratch_scope():
                self._overwrite(self._arranged(self.keyed_rows()))

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Limit partitions per write task. A row's partition is its date's month prefix or undated, so no parsing is needed."""
        return (
            limit_partitions_per_task(rows, month_key("chart_date"))
            if self._rules.by_month
            else rows
        )

    def _overwrite(self, keyed_df: DataFrame) -> None:
        self.stored.overwrite(keyed_df.withColumn(PARTITION, self._rules.partition()))
