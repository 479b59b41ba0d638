"""Joins between a large, possibly skewed DataFrame and a lookup table of unknown size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from chartreach.parallelism import shuffle_partitions
from chartreach.sources.scratch import (
    MeasuredTable,
    materialize,
    materialize_with_stats,
)
from chartreach.sources.tables import small_table

# Maximum uncompressed size of a lookup table to broadcast.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# Each salt bucket of a hot key holds at most this fraction of an average shuffle partition.
SALT_BUCKET_SHARE = 0.25
MAX_HOT_KEYS = 2_000
HOT_KEY_SAMPLE_FRACTION = 0.02
# Number of salt buckets per key when key frequencies are not computed in advance.
FIXED_SALT_BUCKETS = 8
# Keys per 64-bit Bloom filter word, giving a false positive rate of about 2%.
BLOOM_KEYS_PER_WORD = 6

_SUPPORTED_JOINS = ("inner", "left", "left_semi", "left_anti")
# Types for which equal values are guaranteed to have equal hashes.
_BLOOM_KEY_TYPES = ("string", "date", "int", "bigint")
_BYTES_PER_WORD = 24


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | MeasuredTable,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Equi-join ``rows`` to ``lookup`` without sending all rows of a hot key to one task.

    The lookup is materialized and measured first, since AQE would only learn its size after starting to
    shuffle ``rows``. A small lookup is broadcast. If it is too large, or the session has disabled
    broadcasts, the join is salted.
    """
    if how not in _SUPPORTED_JOINS:
        raise ValueError(
            f"A lookup join must be one of {', '.join(_SUPPORTED_JOINS)}, got {how}"
        )
    if not isinstance(lookup, MeasuredTable):
        lookup = materialize_with_stats(lookup, "lookup")
    if can_broadcast(lookup):
        return rows.join(broadcast(lookup.rows), list(on), how)
    return salted_join(rows, lookup.rows, on, how, spread_by, key_counts)


def join_with_bloom_filter(
    rows: DataFrame,
    lookup: MeasuredTable,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Like ``join_lookup``, but avoid shuffling most unmatched rows. Suited to wide rows with a low match rate.

    If the lookup is too large to broadcast, a Bloom filter of its keys is broadcast instead to prefilter the
    rows for the exact join. An anti join then reads ``rows`` twice, so it must be deterministic.
    """
    key_types = [
        (rows.schema[name].dataType, lookup.rows.schema[name].dataType) for name in on
    ]
    hash_compatible = all(
        left_type == right_type and left_type.simpleString() in _BLOOM_KEY_TYPES
        for left_type, right_type in key_types
    )
    if (
        how == "left"
        or not hash_compatible
        or can_broadcast(lookup)
        or _is_broadcast_disabled(rows)
    ):
        return join_lookup(rows, lookup, on, how, spread_by, key_counts)
    candidates, unmatched = _split_by_bloom_filter(rows, lookup, on)
    joined = join_lookup(candidates, lookup, on, how, spread_by, key_counts)
    return joined.unionByName(unmatched) if how == "left_anti" else joined


def can_broadcast(table: MeasuredTable) -> bool:
    return table.size_in_bytes <= MAX_BROADCAST_BYTES and not _is_broadcast_disabled(
        table.rows
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that splits each hot key into salt buckets in proportion to its share of ``rows``.

    Only the lookup rows of hot keys are replicated. A row's salt depends on its input partition and its
    ``spread_by`` values, never on randomness or row order, so it is stable across task retries while identical
    rows in different partitions still spread across buckets. Key frequencies come from ``key_counts``, a table
    of keys and their ``count``, or otherwise from a sample of ``rows``.
    """
    # Equal keys of different types hash differently, so cast both sides to the same types before hashing.
    key_hash = xxhash64(
        *(col(name).try_cast(rows.schema[name].dataType) for name in on)
    )
    salt_counts = (
        estimate_hot_key_salts(rows, key_hash)
        if key_counts is None
        else _salt_counts_by_share(key_counts, key_hash, "count")
    )
    if not salt_counts:
        return rows.join(lookup, list(on), how)
    hot_keys = small_table(
        rows.sparkSession, salt_counts.items(), "_key_hash bigint, _lanes int"
    )
    rows, lookup = (_with_salt_count(df, key_hash, hot_keys) for df in (rows, lookup))
    return _join_salted(
        rows, lookup, on, how, [spark_partition_id(), *spread_by], col("_lanes")
    )


def join_with_fixed_salt(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join with a fixed number of salt buckets per key, for narrow tables that do not justify an extra pass.

    Both sides then come directly from a shuffle, which AQE requires in order to split a bucket that is
    still too large. AQE never splits a plain join to an aggregate on the same key.
    """
    return _join_salted(rows, lookup, on, how, spread_by, lit(FIXED_SALT_BUCKETS))


def estimate_hot_key_salts(rows: DataFrame, key_hash: Column) -> dict[int, int]:
    """Return salt bucket counts by key hash, for keys that need more than one bucket.

    Key frequencies are estimated from a sample. An inaccurate estimate or a hash collision only affects how
    a key is distributed, never the join result.
    """
    sampled = rows.select(key_hash.alias("key")).sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
    return _salt_counts_by_share(sampled, col("key"), lit(1))


def _is_broadcast_disabled(rows: DataFrame) -> bool:
    return rows.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")


def _split_by_bloom_filter(
    rows: DataFrame, lookup: MeasuredTable, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key may be in the lookup and those whose key definitely is not.

    Each key's hash selects one word and four bits within it. The filter is capped at the broadcast limit, at
    the cost of a higher false positive rate.
    """
    num_words = max(
        1,
        min(
            math.ceil(lookup.count / BLOOM_KEYS_PER_WORD),
            MAX_BROADCAST_BYTES // _BYTES_PER_WORD,
        ),
    )
    key_hash = xxhash64(*on)
    word_index = shiftrightunsigned(key_hash, 24) % num_words
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in range(0, 24, 6)
    )
    bitmask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in bit_positions
        ),
    )
    bloom_filter = materialize(
        lookup.rows.groupBy(word_index.alias("_word")).agg(
            bit_or(bitmask).alias("_bits")
        ),
        "screen",
    )
    joined = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined.where(might_match).drop(*bloom_filter.columns), joined.where(
        ~might_match
    ).drop(*bloom_filter.columns)


def _salt_counts_by_share(
    rows: DataFrame, key_hash: Column, weight: Column | str
) -> dict[int, int]:
    total_buckets = math.ceil(shuffle_partitions(rows.sparkSession) / SALT_BUCKET_SHARE)
    weights = (
        rows.select(key_hash, weight)
        .toDF("key", "weight")
        .rollup("key")
        .agg(F.sum("weight").alias("weight"))
    )
    counts = dict(
        weights.orderBy(desc("weight")).take(min(total_buckets, MAX_HOT_KEYS) + 1)
    )
    # Hashes are never null, so the null key identifies the rollup's grand total.
    total = counts.pop(None, 0)
    return {
        key: math.ceil(total_buckets * count / total)
        for key, count in counts.items()
        if total_buckets * count > total
    }


def _join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[Column | str],
    salt_count: Column,
) -> DataFrame:
    rows = rows.withColumn("_lane", pmod(F.hash(*spread_by), salt_count))
    lookup = lookup.withColumn("_lane", explode(sequence(lit(0), salt_count - 1)))
    return (
        rows.drop("_lanes")
        .join(lookup.drop("_lanes"), [*on, "_lane"], how)
        .drop("_lane")
    )


def _with_salt_count(df: DataFrame, key_hash: Column, hot_keys: DataFrame) -> DataFrame:
    joined = df.withColumn("_key_hash", key_hash).join(
        broadcast(hot_keys), "_key_hash", "left"
    )
    return joined.select(*df.columns, coalesce("_lanes", lit(1)).alias("_lanes"))
