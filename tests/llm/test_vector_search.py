"""Test learned partitioning, and compare vector search with brute-force k-NN."""

import math

import numpy as np
import pytest

from chartreach.llm.routing import (
    Router,
    partition_graph,
    l2_normalize,
    build_knn_graph,
)
from chartreach.llm.vector_search import VectorIndex, find_nearest_vectors
from tests.helpers import assert_same_rows, get_query_plan, tuples
from tests.llm.corpus import documents

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def generate_clustered_vectors(count, num_clusters=8, dimensions=16):
    rng = np.random.default_rng(12)
    centroids = rng.normal(size=(num_clusters, dimensions))
    return centroids[np.arange(count) % num_clusters] + 0.3 * rng.normal(
        size=(count, dimensions)
    )


def brute_force_knn(queries, rows, k):
    results = []
    for query_id, query in queries:
        scores = sorted(
            (-float(np.cumsum(np.multiply(query, vector))[-1]), vec_id)
            for vec_id, vector in rows
        )
        top_k = {}
        for negated_score, vec_id in scores:
            if vec_id != query_id and len(top_k) < k:
                top_k.setdefault(vec_id, -negated_score)
        results += [
            (query_id, rank, *entry) for rank, entry in enumerate(top_k.items(), 1)
        ]
    return results


@pytest.mark.parametrize("parts", [2, 7, 8])
def test_graph_partitions_are_balanced_with_low_edge_cut(parts):
    neighbours = build_knn_graph(l2_normalize(generate_clustered_vectors(803)), 10)
    labels = partition_graph(neighbours, parts, np.random.default_rng(0))
    assert np.ptp(np.bincount(labels, minlength=parts)) <= 1
    assert (labels[neighbours] != labels[:, None]).mean() < 0.2


def test_routes_unseen_vectors_to_same_partition_as_neighbours():
    vectors = l2_normalize(generate_clustered_vectors(1600))
    partition_ids = Router.fit(vectors[:800], 8).rank(vectors, 1)[:, 0]
    assert (
        partition_ids[build_knn_graph(vectors, 5)[800:]] == partition_ids[800:, None]
    ).mean() > 0.95


def test_search_with_few_probes_achieves_reported_recall(spark):
    rows = list(enumerate(generate_clustered_vectors(1200).tolist()))
    vectors_df = documents(spark, rows, VECTORS_SCHEMA)
    index = VectorIndex.build(vectors_df, partitions=16, sample_size=600)
    queries_df = vectors_df.where("vec_id % 25 = 0")
    assert (sum(index.sizes.values()), index.router.partitions) == (1200, 16)

    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(rows[::25], rows, 10)
    }
    retrieved = set(
        tuples(index.search(queries_df, k=10, probes=3).select("query_id", "vec_id"))
    )
    assert index.recall_by_probes(queries_df, k=10)[2] == pytest.approx(
        len(retrieved & ground_truth) / len(ground_truth)
    )
    assert len(retrieved & ground_truth) / len(ground_truth) >= 0.9


def test_probing_all_partitions_is_exact_with_ties_duplicate_vectors_and_invalid_rows(
    shuffling_spark,
):
    vectors = generate_clustered_vectors(240, dimensions=5)
    vectors[::3] = vectors[0]
    rows = [
        *enumerate(vectors.tolist()),
        (4, vectors[4].tolist()),
        (5, (2 * vectors[0]).tolist()),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 5,
        [-0.0] * 5,
        [1.0] * 4,
        *([1.0] * 4 + [value] for value in (None, math.nan, math.inf)),
    ]
    vectors_df = documents(
        shuffling_spark,
        [*rows, *zip(range(300, 500, 20), invalid_vectors), (None, [9.0] * 5)],
        VECTORS_SCHEMA,
    )
    index = VectorIndex.build(vectors_df, partitions=4)
    result_df = index.search(
        vectors_df.where("vec_id % 20 = 0"), k=20, probes=4, block_rows=7
    )
    assert sorted(tuples(result_df)) == brute_force_knn(rows[:240:20], rows, 20)


@pytest.mark.parametrize("count", [1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, count):
    rows = list(enumerate([[1.0, 0.0], [-1.0, 0.0], [0.0, 2.0]][:count]))
    vectors_df = documents(spark, rows, VECTORS_SCHEMA)
    assert_same_rows(
        tuples(find_nearest_vectors(vectors_df, vectors_df, k=20)),
        brute_force_knn(rows, rows, 20),
    )


def test_search_probes_extra_partitions_to_reach_k_candidates(spark):
    vectors_df = documents(
        spark, enumerate(generate_clustered_vectors(256).tolist()), VECTORS_SCHEMA
    )
    result_df = VectorIndex.build(vectors_df).search(
        vectors_df.where("vec_id < 5"), k=100, probes=1
    )
    assert_same_rows(
        tuples(result_df.groupBy("query_id").count()),
        [(query_id, 100) for query_id in range(5)],
    )


def test_partition_count_scales_with_row_count_and_is_capped_by_sample_size(
    spark, monkeypatch
):
    monkeypatch.setattr("chartreach.llm.vector_search.BLOCK_ROWS", 40)
    vectors_df = documents(
        spark, enumerate(generate_clustered_vectors(3000).tolist()), VECTORS_SCHEMA
    )
    for sample_size, expected_partitions in ((3000, 75), (320, 10)):
        index = VectorIndex.build(vectors_df, sample_size=sample_size)
        assert (index.router.partitions, sum(index.sizes.values())) == (
            expected_partitions,
            3000,
        )


def test_applies_top_k_before_shuffle_unless_queries_are_duplicated(spark):
    rows = list(enumerate(generate_clustered_vectors(130).tolist()))
    vectors_df = documents(spark, rows, VECTORS_SCHEMA)
    index = VectorIndex.build(vectors_df)
    queries_df = vectors_df.where("vec_id < 3")
    result_df, duplicate_query_result_df = (
        index.search(df, k=5, probes=4)
        for df in (queries_df, queries_df.union(queries_df))
    )
    assert "Aggregate" not in get_query_plan(
        result_df
    ) and "row_number(), 5, Partial" in get_query_plan(result_df)
    assert (
        sorted(tuples(result_df))
        == sorted(tuples(duplicate_query_result_df))
        == brute_force_knn(rows[:3], rows, 5)
    )
