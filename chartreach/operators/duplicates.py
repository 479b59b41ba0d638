"""Skew-resistant duplicate detection and removal that avoids shuffling all copies of a row to one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from chartreach.functions.text import row_fingerprint
from chartreach.operators.joins import can_broadcast, join_lookup
from chartreach.parallelism import shuffle_partitions
from chartreach.sources.scratch import MeasuredTable, materialize_with_stats

COPIES_PER_RUN = 10_000


def find_duplicate_candidates(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, plus occasional false positives from hash collisions.

    Duplicates are rare, so finding them by hash avoids shuffling all the other rows.
    """
    hashed, duplicate_hashes = _find_duplicate_hashes(df, key_cols)
    return join_lookup(
        hashed, duplicate_hashes, ["_hash"], "left_semi", spread_by=df.columns
    ).drop("_hash")


def mark_duplicate_rows(
    df: DataFrame, copies_per_run: int = COPIES_PER_RUN
) -> DataFrame:
    """Add ``is_repeat``, which is true for every copy of a row except the first. Nulls compare as equal."""
    return _mark_duplicate_candidates(
        df,
        df.columns,
        lambda candidates: _mark_duplicates_by_count(candidates, copies_per_run),
    )


def mark_duplicate_keys(
    df: DataFrame, key_col: str, order_by: Sequence[Column]
) -> DataFrame:
    """Add ``is_repeat``, which is true for every row of a non-null key except the first by ``order_by``."""
    fingerprint = row_fingerprint(df.columns)
    preferred_fingerprint = F.min(struct(*order_by, fingerprint.alias("fingerprint")))[
        "fingerprint"
    ]
    is_repeat = col("_keeper").isNotNull() & (
        col("is_repeat") | (col("_keeper") != fingerprint)
    )

    def mark_duplicates(candidates: DataFrame) -> DataFrame:
        key_stats = (
            candidates.where(col(key_col).isNotNull())
            .groupBy(key_col)
            .agg(preferred_fingerprint.alias("_keeper"), count("*").alias("_n"))
        )
        duplicate_keys = key_stats.where(col("_n") > 1).drop("_n")
        joined = join_lookup(
            _mark_duplicates_by_count(candidates, COPIES_PER_RUN),
            duplicate_keys,
            [key_col],
            "left",
            spread_by=df.columns,
        )
        return joined.select(*df.columns, is_repeat.alias("is_repeat"))

    return _mark_duplicate_candidates(df, [key_col], mark_duplicates)


def deduplicate_stream(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``key_cols``, regardless of how far apart the duplicates arrive.

    Spark's streaming deduplication shuffles every duplicate to the task that holds the row's state, so each
    Arrow batch is deduplicated locally first.
    """
    return stream.mapInArrow(_deduplicate_batches, stream.schema).dropDuplicates(
        list(key_cols)
    )


def _find_duplicate_hashes(
    df: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, MeasuredTable]:
    hashed = df.withColumn("_hash", xxhash64(*key_cols))
    return hashed, materialize_with_stats(
        hashed.groupBy("_hash").count().where("count > 1").select("_hash"), "repeats"
    )


def _mark_duplicate_candidates(
    df: DataFrame,
    key_cols: Sequence[str],
    mark_duplicates: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``mark_duplicates`` to candidate rows only if a broadcast join can isolate them, otherwise to all rows."""
    hashed, duplicate_hashes = _find_duplicate_hashes(df, key_cols)
    if not can_broadcast(duplicate_hashes):
        return mark_duplicates(df)
    candidates, unique_rows = (
        join_lookup(hashed, duplicate_hashes, ["_hash"], how)
        for how in ("left_semi", "left_anti")
    )
    return mark_duplicates(candidates.drop("_hash")).unionByName(
        unique_rows.drop("_hash").withColumn("is_repeat", lit(False))
    )


def _mark_duplicates_by_count(df: DataFrame, copies_per_run: int) -> DataFrame:
    """Mark duplicates by counting them before the shuffle, then re-expanding them in runs distributed across tasks."""
    duplicate_counts = df.groupBy(*df.columns).agg((count("*") - 1).alias("_surplus"))
    run_starts = sequence(lit(0).cast("long"), col("_surplus") - 1, lit(copies_per_run))
    runs = duplicate_counts.where(col("_surplus") > 0).withColumn(
        "_start", explode(run_starts)
    )
    run_length = least(col("_surplus") - col("_start"), lit(copies_per_run)).cast("int")
    # The runs are tiny until exploded, so set the partition count to stop AQE from coalescing them into one task.
    duplicates = runs.repartition(
        shuffle_partitions(df.sparkSession), *df.columns, "_start"
    ).select(
        *df.columns, explode(array_repeat(lit(True), run_length)).alias("is_repeat")
    )
    # Reference the count so that both branches have the same aggregate and Spark reuses the shuffle exchange.
    first_occurrences = duplicate_counts.select(
        *df.columns, (col("_surplus") < 0).alias("is_repeat")
    )
    return first_occurrences.unionByName(duplicates)


def _deduplicate_batches(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks:
        yield from pa.table(chunk).group_by(
            chunk.schema.names, use_threads=False
        ).aggregate([]).to_batches()
