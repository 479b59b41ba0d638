"""Frequent itemset mining with a maximum itemset size.

MLlib's FP-growth has no size limit, so two baskets sharing forty items would cause a combinatorial explosion.
This module uses level-wise Apriori without enumerating a basket's subsets: each block of baskets is encoded as
one bitmap per item, and a candidate's count is the popcount of the bitwise AND of its items' bitmaps.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    element_at,
    explode,
    lit,
    pmod,
    sequence,
)

from chartreach.operators.cooccurrence import cross_products, with_diagonal_totals
from chartreach.parallelism import block_count
from chartreach.sources.scratch import materialize, materialize_with_stats

BASKETS_PER_BLOCK = 200_000
WORDS_PER_STEP = 1_000_000


def frequent_itemsets(
    baskets: DataFrame,
    basket_col: str,
    items_col: str,
    max_size: int,
    min_support: float,
    min_count: int = 1,
    baskets_per_block: int = BASKETS_PER_BLOCK,
) -> DataFrame:
    """Return the ``items``, ``count``, ``support`` and ``lift`` of frequent itemsets of size 2 to ``max_size``.

    ``baskets`` must have a unique ID in ``basket_col`` and an array of distinct items in ``items_col``. Lift is
    an itemset's support divided by the product of its items' individual supports.
    """
    materialized = materialize_with_stats(
        baskets.select(basket_col, col(items_col).alias("contents")), "baskets"
    )
    baskets = materialized.rows
    num_baskets = materialized.count
    threshold = max(min_count, math.ceil(Fraction(str(min_support)) * num_baskets))
    num_blocks = block_count(baskets.sparkSession, num_baskets, baskets_per_block)

    levels = [materialize(_frequent_pairs(baskets, basket_col, threshold), "itemsets")]
    for size in range(3, max_size + 1):
        block_id = pmod(F.hash(basket_col), lit(num_blocks)).alias("block")
        eligible_baskets = baskets.where(F.size("contents") >= size).select(
            block_id, "contents"
        )
        candidate_counts = _count_candidates(
            eligible_baskets, _generate_candidates(levels[-1], size), num_blocks
        )
        levels.append(
            materialize(candidate_counts.where(col("count") >= threshold), "itemsets")
        )

    support = col("count") / num_baskets
    expected_support = aggregate(
        "item_counts", lit(1.0), lambda product, count: product * count / num_baskets
    )
    return reduce(DataFrame.unionByName, levels).select(
        "items",
        "count",
        support.alias("support"),
        (support / expected_support).alias("lift"),
    )


def _frequent_pairs(baskets: DataFrame, basket_col: str, threshold: int) -> DataFrame:
    cells = baskets.select(basket_col, explode("contents").alias("item"))
    pairs = with_diagonal_totals(
        cross_products(cells, basket_col, "item", {}).where(col("shared") >= threshold),
        ["shared"],
    )
    return pairs.where(col("a") < col("b")).select(
        array("a", "b").alias("items"),
        array("shared_of_a", "shared_of_b").alias("item_counts"),
        col("shared").alias("count"),
    )


def _generate_candidates(previous_level: DataFrame, size: int) -> DataFrame:
    """Generate sorted itemsets of ``size`` items whose subsets of ``size - 1`` items are all in ``previous_level``."""
    prefixes = previous_level.select(
        "items", "item_counts", F.slice("items", 2, size - 2).alias("middle")
    )
    suffixes = previous_level.select(
        F.slice("items", 1, size - 2).alias("middle"),
        element_at("items", -1).alias("last"),
        element_at("item_counts", -1).alias("last_count"),
    )
    candidates = prefixes.join(suffixes, "middle").select(
        array_append("items", col("last")).alias("items"),
        array_append("item_counts", col("last_count")).alias("item_counts"),
    )
    subsets = previous_level.select(col("items").alias("subset"))
    for omitted_index in range(1, size - 1):
        subset = array(
            *(col("items")[index] for index in range(size) if index != omitted_index)
        )
        candidates = candidates.join(subsets, subset == col("subset"), "left_semi")
    return candidates


def _count_candidates(
    baskets: DataFrame, candidates: DataFrame, num_blocks: int
) -> DataFrame:
    replicated_candidates = candidates.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    item_type = candidates.schema["items"].dataType.elementType.simpleString()
    schema = f"items array<{item_type}>, item_counts array<bigint>, count bigint"
    subtotals = (
        baskets.groupBy("block")
        .cogroup(replicated_candidates.groupBy("block"))
        .applyInArrow(_count_in_block, schema)
    )
    return subtotals.groupBy("items", "item_counts").agg(F.sum("count").alias("count"))


def _count_in_block(baskets: pa.Table, candidates: pa.Table) -> pa.Table:
    counts = np.zeros(len(candidates), dtype=np.int64)
    if len(baskets) and len(candidates):
        candidate_items = pc.list_flatten(candidates["items"])
        vocabulary = pc.unique(candidate_items)
        bitmaps = _build_bitmaps(baskets["contents"].combine_chunks(), vocabulary)
        item_indices = (
            pc.index_in(candidate_items, vocabulary)
            .to_numpy()
            .reshape(len(candidates), -1)
        )
        batch_size = max(1, WORDS_PER_STEP // bitmaps.shape[1])
        for start in range(0, len(item_indices), batch_size):
            intersection = np.bitwise_and.reduce(
                bitmaps[item_indices[start : start + batch_size]], axis=1
            )
            counts[start : start + batch_size] = np.bitwise_count(intersection).sum(
                axis=1
            )
    return candidates.select(["items", "item_counts"]).append_column(
        "count", pa.array(counts)
    )


def _build_bitmaps(basket_items: pa.ListArray, vocabulary: pa.Array) -> np.ndarray:
    """Build one bitmap of 64-bit words per vocabulary item, with a bit set for each basket that contains it."""
    item_indices = pc.index_in(basket_items.flatten(), vocabulary)
    basket_indices = (
        pc.list_parent_indices(basket_items)
        .filter(item_indices.is_valid())
        .to_numpy()
        .astype(np.uint64)
    )
    bitmaps = np.zeros(
        (len(vocabulary), math.ceil(len(basket_items) / 64)), dtype=np.uint64
    )
    np.bitwise_or.at(
        bitmaps,
        (item_indices.drop_null().to_numpy(), basket_indices // 64),
        np.uint64(1) << basket_indices % 64,
    )
    return bitmaps
