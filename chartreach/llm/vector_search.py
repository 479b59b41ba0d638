"""Approximate maximum inner product search (MIPS) over learned partitions.

Each vector is assigned to the partition that the router ranks highest for it. A query probes several of its
top-ranked partitions, where candidates are ranked by exact score. The probe count is calibrated as the smallest
that reaches a target recall against brute-force search.

A vector is excluded, both as a candidate and as a query, if it is null or all zeros, has a null or non-finite
component, has no ``vec_id``, or does not have the most common dimensionality. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    col,
    desc,
    exists,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    spark_partition_id,
)

from chartreach.llm.arrays import RaggedArray, mark_run_starts
from chartreach.llm.routing import Router
from chartreach.llm.sampling import take_bounded_sample
from chartreach.operators.ranking import top_k_per_group
from chartreach.sources.scratch import materialize

MIN_PARTITIONS = 64
SAMPLE_SIZE = 32_768
# Each task compares a block of queries with a block of one partition, so partition skew does not increase task size.
BLOCK_ROWS = 16_384
# Minimum and maximum number of sampled vectors per partition for training the router.
MIN_SAMPLES_PER_PARTITION = 32
MAX_SAMPLES_PER_PARTITION = 128

_DOT_PRODUCTS_PER_BATCH = 1 << 20
_ROUTING_BATCH_SIZE = 1024


@dataclass(frozen=True)
class VectorIndex:
    """A partitioned vector index.

    ``rows`` has columns ``vec_id``, ``embedding`` and ``partition``. ``sizes`` maps each partition to its row count.
    """

    rows: DataFrame
    sizes: Mapping[int, int]
    router: Router
    dimensions: int
    repeats_ids: bool

    @classmethod
    def build(
        cls,
        vectors_df: DataFrame,
        partitions: int | None = None,
        sample_size: int = SAMPLE_SIZE,
    ) -> VectorIndex:
        """Learn up to ``partitions`` partitions from at most ``sample_size`` vectors, then index all valid vectors.

        Defaults to one partition per block of rows, capped by the number of partitions the sample can train.
        """
        valid_df = _filter_valid_vectors(vectors_df)
        length_counts_df = valid_df.groupBy(size("embedding").alias("length")).count()
        dimensions, num_vectors = length_counts_df.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        valid_df = valid_df.where(size("embedding") == dimensions)

        target_partitions = partitions or max(
            MIN_PARTITIONS, math.ceil(num_vectors / BLOCK_ROWS)
        )
        sample_table = take_bounded_sample(
            valid_df.select("embedding"),
            min(sample_size, MAX_SAMPLES_PER_PARTITION * target_partitions),
            num_vectors,
        )
        sample = _to_matrix(sample_table["embedding"], dimensions)
        router = Router.fit(
            sample,
            max(1, min(target_partitions, len(sample) // MIN_SAMPLES_PER_PARTITION)),
        )
        partition_col = _apply_embedding_udf(
            lambda batch: pa.array(router.rank(batch, 1).ravel()), "long", dimensions
        )
        indexed_df = materialize(
            valid_df.withColumn("partition", partition_col), "vectors"
        )
        return cls(
            indexed_df,
            dict(indexed_df.groupBy("partition").count().collect()),
            router,
            dimensions,
            _has_duplicate_ids(indexed_df),
        )

    def search(
        self, queries_df: DataFrame, k: int, probes: int, block_rows: int = BLOCK_ROWS
    ) -> DataFrame:
        """Return the top ``k`` matches for each query from its ``probes`` highest-ranked partitions.

        The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the double-precision
        inner product, with ties broken by the smaller ID. A query never matches its own ID. Duplicate IDs are
        returned once, with their best score. Additional partitions are probed if these contain too few rows.
        """
        routed_df = materialize(
            self._queries(queries_df).withColumn("routes", self._routes(probes, k)),
            "queries",
        )
        probes_df = routed_df.select(
            "vec_id", "embedding", explode("routes").alias("partition")
        )
        num_query_blocks = self._blocks(
            dict(probes_df.groupBy("partition").count().collect()), block_rows
        )
        num_row_blocks = self._blocks(self.sizes, block_rows)
        dimensions = self.dimensions

        def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            return _search_exact_knn(queries, candidates, k, dimensions).drop_columns(
                "partition"
            )

        tile_keys = ("partition", "query_block", "row_block")
        query_groups = _replicate_to_tiles(
            probes_df, "query_block", num_query_blocks, "row_block", num_row_blocks
        ).groupBy(*tile_keys)
        candidate_groups = _replicate_to_tiles(
            self.rows, "row_block", num_row_blocks, "query_block", num_query_blocks
        ).groupBy(*tile_keys)
        matches_df = query_groups.cogroup(candidate_groups).applyInArrow(
            search_tile, "query_id long, vec_id long, score double"
        )
        return _select_top_k(
            matches_df, k, self.repeats_ids or _has_duplicate_ids(routed_df)
        ).select("query_id", "rank", "vec_id", "score")

    def recall_by_probes(
        self, queries_df: DataFrame, k: int, sample_size: int = 256
    ) -> np.ndarray:
        """Estimate recall at 1, 2, ... probes against a brute-force search for ``sample_size`` sampled queries."""
        valid_df = self._queries(queries_df)
        dimensions = self.dimensions
        sample = take_bounded_sample(valid_df, sample_size, valid_df.count())

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _search_exact_knn(
                    sample, pa.table(batch), k, dimensions
                ).to_batches()

        matches_df = self.rows.mapInArrow(
            search_batches, "query_id long, vec_id long, score double, partition long"
        )
        ground_truth_df = _select_top_k(
            matches_df,
            k,
            self.repeats_ids or len(sample["vec_id"].unique()) < len(sample),
        )
        routes = self.router.rank(
            _to_matrix(sample["embedding"], dimensions), self.router.partitions
        )
        partition_ranks = dict(
            zip(sample["vec_id"].to_pylist(), np.argsort(routes, axis=1))
        )
        probe_ranks = [
            partition_ranks[query_id][partition]
            for query_id, partition in ground_truth_df.select(
                "query_id", "partition"
            ).collect()
        ]
        if not probe_ranks:
            return np.ones(self.router.partitions)
        return np.cumsum(
            np.bincount(probe_ranks, minlength=self.router.partitions)
        ) / len(probe_ranks)

    def _queries(self, queries_df: DataFrame) -> DataFrame:
        return _filter_valid_vectors(queries_df).where(
            size("embedding") == self.dimensions
        )

    def _routes(self, probes: int, k: int) -> Column:
        router = self.router
        partition_sizes = np.array(
            [self.sizes.get(partition, 0) for partition in range(router.partitions)]
        )

        def select_partitions(vectors: np.ndarray) -> pa.Array:
            ranked_partitions = router.rank(vectors, router.partitions)
            rows_before = (
                np.cumsum(partition_sizes[ranked_partitions], axis=1)
                - partition_sizes[ranked_partitions]
            )
            is_probed = (np.arange(router.partitions) < probes) | (rows_before <= k)
            return RaggedArray.from_lengths(
                ranked_partitions[is_probed], is_probed.sum(axis=1)
            ).to_lists()

        return _apply_embedding_udf(select_partitions, "array<long>", self.dimensions)

    def _blocks(self, row_counts: Mapping[int, int], block_rows: int) -> Column:
        block_counts = [
            math.ceil(row_counts.get(partition, 1) / block_rows)
            for partition in range(self.router.partitions)
        ]
        return lit(block_counts)[col("partition").cast("int")]


def find_nearest_vectors(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    target_recall: float = 0.95,
    partitions: int | None = None,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Index ``vectors_df`` and search it with enough probes to reach ``target_recall``. Empty inputs return no rows."""
    index = VectorIndex.build(vectors_df, partitions, sample_size)
    return index.search(
        queries_df,
        k,
        1 + int(index.recall_by_probes(queries_df, k).searchsorted(target_recall)),
    )


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    # Spark sorts NaN above infinity, so the bounds check excludes it as well.
    min_value = array_min("embedding")
    max_value = array_max("embedding")
    has_no_nulls = ~exists("embedding", lambda component: component.isNull())
    is_valid = (
        has_no_nulls
        & (min_value > -math.inf)
        & (max_value < math.inf)
        & ((min_value != 0) | (max_value != 0))
    )
    return vectors_df.select(col("vec_id").cast("long"), "embedding").where(
        col("vec_id").isNotNull() & is_valid
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(embeddings), np.float64).reshape(-1, dimensions)


def _apply_embedding_udf(
    func: Callable[[np.ndarray], pa.Array], return_type: str, dimensions: int
) -> Column:
    """Apply ``func`` to the ``embedding`` column in small batches, since each vector gets a score per partition."""

    def apply_in_batches(embeddings: pa.Array) -> pa.Array:
        batches = np.array_split(
            _to_matrix(embeddings, dimensions),
            1 + len(embeddings) // _ROUTING_BATCH_SIZE,
        )
        return pa.concat_arrays([func(batch) for batch in batches])

    return arrow_udf(apply_in_batches, return_type)("embedding")


def _replicate_to_tiles(
    df: DataFrame,
    block_col: str,
    num_blocks: Column,
    other_block_col: str,
    num_other_blocks: Column,
) -> DataFrame:
    """Hash each row to one block, then replicate it for every block on the other side of the cogroup."""
    bucketed_df = df.withColumn(
        block_col, pmod(F.hash("vec_id", spark_partition_id()), num_blocks)
    )
    return bucketed_df.withColumn(
        other_block_col, explode(sequence(lit(0), num_other_blocks - 1))
    )


def _has_duplicate_ids(vectors_df: DataFrame) -> bool:
    return vectors_df.selectExpr("count(DISTINCT vec_id) < count(*)").first()[0]


def _select_top_k(matches_df: DataFrame, k: int, has_duplicate_ids: bool) -> DataFrame:
    """Return the top ``k`` matches per query.

    Unless matches must be deduplicated first, each task shuffles only its local top ``k`` per query.
    """
    if has_duplicate_ids:
        agg_exprs = (
            max_by(name, "score").alias(name)
            for name in matches_df.columns
            if name not in ("query_id", "vec_id")
        )
        matches_df = matches_df.groupBy("query_id", "vec_id").agg(*agg_exprs)
    return top_k_per_group(
        matches_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )


def _search_exact_knn(
    queries: pa.Table, candidates: pa.Table, k: int, dimensions: int
) -> pa.Table:
    """Return the exact top ``k`` IDs among ``candidates`` for each query."""
    query_matrix, candidate_matrix = (
        _to_matrix(table["embedding"], dimensions) for table in (queries, candidates)
    )
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    batch_size = math.ceil(_DOT_PRODUCTS_PER_BATCH / max(len(candidates), 1))
    for start in range(0, len(queries) if len(candidates) else 0, batch_size):
        batch_slice = slice(start, start + batch_size)
        results.append(
            _rerank(
                query_matrix[batch_slice],
                query_ids[batch_slice],
                candidate_matrix,
                candidate_ids,
                k,
            )
        )
    matched_query_ids, match_idx, scores = map(np.concatenate, zip(*results))
    partitions = candidates["partition"].take(match_idx)
    return pa.table(
        {
            "query_id": matched_query_ids,
            "vec_id": candidate_ids[match_idx],
            "score": scores,
            "partition": partitions,
        }
    )


def _rerank(
    queries: np.ndarray,
    query_ids: np.ndarray,
    candidates: np.ndarray,
    candidate_ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shortlist candidates with a matrix product, then rescore them and return the top ``k`` per query.

    Rounding in the matrix product depends on row position, so identical vectors would not tie. Rescoring one
    component at a time makes the scores deterministic.
    """
    is_not_self = query_ids[:, None] != candidate_ids
    dot_products = np.where(is_not_self, queries @ candidates.T, -np.inf)
    shortlist_size = min(
        len(candidates), k + len(candidates) - len(np.unique(candidate_ids))
    )
    tolerance = 1e-9 * np.abs(queries).sum(axis=1) * np.abs(candidates).max()
    query_idx, candidate_idx = np.nonzero(
        is_not_self
        & ~(
            dot_products
            < (
                np.partition(dot_products, -shortlist_size)[:, -shortlist_size]
                - tolerance
            )[:, None]
        )
    )

    scores = np.zeros(len(query_idx))
    for query_components, candidate_components in zip(queries.T, candidates.T):
        scores += query_components[query_idx] * candidate_components[candidate_idx]
    id_order = np.lexsort((-scores, candidate_ids[candidate_idx], query_idx))
    deduplicated = id_order[
        mark_run_starts(query_idx[id_order])
        | mark_run_starts(candidate_ids[candidate_idx[id_order]])
    ]
    ranked = deduplicated[np.lexsort((-scores[deduplicated], query_idx[deduplicated]))]
    top_k = ranked[
        np.arange(len(ranked)) - query_idx[ranked].searchsorted(query_idx[ranked]) < k
    ]
    return query_ids[query_idx[top_k]], candidate_idx[top_k], scores[top_k]
