"""Test operators against reference implementations, with thresholds lowered to exercise large-input code paths."""

import random
import statistics
from collections import Counter
from itertools import combinations, combinations_with_replacement

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    lit,
    nullif,
    row_number,
    spark_partition_id,
    when,
)

from chartreach.operators import (
    cooccurrence,
    duplicates,
    graphs,
    joins,
    kmeans,
    linear,
    ranking,
)
from chartreach.operators.daily import aggregate_daily
from chartreach.operators.itemsets import frequent_itemsets
from chartreach.operators.moments import (
    covariance_name,
    pool_moments,
    pooled_correlation,
)
from chartreach.operators.neighbours import nearest_neighbours
from chartreach.operators.recommender import recommend
from chartreach.sources.tables import small_table
from tests import brute_force
from tests.helpers import assert_same_rows, group_rows, get_query_plan, records, tuples


def make_skewed_df(spark):
    """Build a skewed DataFrame in which a third of the rows are identical and have key 0."""
    number = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(0, 6000, 1, 24).select(
        nullif(number % 500, lit(7)).alias("key"), number.alias("number")
    )


def make_lookup_df(spark):
    return small_table(
        spark,
        [(0, "again"), (None, "none"), *((key, "x") for key in range(400))],
        "key int, v string",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(shuffling_spark, how):
    df = make_skewed_df(shuffling_spark)
    lookup_df = make_lookup_df(shuffling_spark)
    joined_df = joins.join_lookup(df, lookup_df, ["key"], how, ["number"])
    assert_same_rows(tuples(joined_df), tuples(df.join(lookup_df, "key", how)))


def test_salted_join_distributes_identical_rows_across_partitions(shuffling_spark):
    df = joins.salted_join(
        make_skewed_df(shuffling_spark),
        make_lookup_df(shuffling_spark),
        ["key"],
        "left_semi",
    )
    partition_key_counts = Counter(tuples(df.select(spark_partition_id(), "key")))
    assert max(partition_key_counts.values()) < 2000 / 2


def test_lookup_is_broadcast_only_within_size_limit(spark, monkeypatch):
    df = make_skewed_df(spark)
    lookup_df = make_lookup_df(spark)
    assert "_lane" not in get_query_plan(joins.join_lookup(df, lookup_df, ["key"]))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    assert "_lane" in get_query_plan(joins.join_lookup(df, lookup_df, ["key"]))


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_mark_duplicate_rows_flags_all_but_one_occurrence(request, session):
    rows = [("a", None)] * 25 + [(None, "a"), (None, None), (None, None), ("b", "b")]
    df = duplicates.mark_duplicate_rows(
        small_table(request.getfixturevalue(session), rows, "x string, y string"), 4
    )
    assert_same_rows(
        tuples(df), [(*row, row in rows[:i]) for i, row in enumerate(rows)]
    )


def test_mark_duplicate_keys_leaves_preferred_row_unflagged(spark):
    df = small_table(
        spark,
        [("a", 2), ("a", 1), ("a", 1), ("b", 5), (None, 3), (None, 3)],
        "key string, value int",
    )
    assert_same_rows(
        tuples(duplicates.mark_duplicate_keys(df, "key", [col("value")])),
        [
            ("a", 2, True),
            ("a", 1, False),
            ("a", 1, True),
            ("b", 5, False),
            (None, 3, False),
            (None, 3, False),
        ],
    )


def test_aggregate_daily_matches_group_by_and_window_adds_no_shuffle(spark):
    day = date_add(lit("2019-12-30"), (col("id") % 90).cast("int"))
    df = spark.range(900).select(
        nullif(col("id") % 7, lit(0)).alias("key"), day.alias("day"), "id"
    )
    daily_df = aggregate_daily(df, ["key"], "id", "sum")
    assert_same_rows(tuples(daily_df), tuples(df.groupBy("key", "day").sum("id")))
    numbered_df = daily_df.withColumn(
        "number", row_number().over(Window.partitionBy("key").orderBy("day"))
    )
    assert get_query_plan(numbered_df).count("hashpartitioning") == 2


def test_median_is_exact_when_group_spans_partitions(shuffling_spark):
    rng = random.Random(1)
    sizes = {"hot": 2000, "odd": 31, "two": 2, "one": 1}
    values = {
        key: [float(rng.randrange(300)) for _ in range(size)]
        for key, size in sizes.items()
    }
    rows = [(key, value) for key, group in values.items() for value in [*group, None]]
    medians = ranking.exact_median(
        small_table(shuffling_spark, rows, "key string, value double"), ["key"], "value"
    )
    assert_same_rows(
        tuples(medians),
        [(key, len(group), statistics.median(group)) for key, group in values.items()],
    )


def test_pooled_moments_are_numerically_stable_for_large_values_with_low_variance(
    shuffling_spark,
):
    rng = random.Random(2)
    rows = [
        (None, i, rng.randrange(4), rng.random(), float(rng.randrange(9)))
        for i in range(300)
    ]
    df = small_table(
        shuffling_spark, rows, "key string, part int, weight long, x double, y double"
    )
    df = df.withColumns({"y": col("y") + 1e9, "flat": lit(0.1)})
    pairs = list(combinations_with_replacement(["x", "y", "flat"], 2))
    pooled_df = pool_moments(df, ["key"], "weight", pairs, {"parts": F.count("*")})

    x, y = (
        np.repeat([row[i] for row in rows], [row[2] for row in rows]) for i in (3, 4)
    )
    measures = (
        covariance_name("y", "y"),
        pooled_correlation("x", "y"),
        pooled_correlation("x", "flat"),
    )
    expected = (300, len(x), x.mean(), 0.1, y.var(), np.corrcoef(x, y)[0, 1], None)
    assert_same_rows(
        tuples(pooled_df.select("parts", "weight", "x", "flat", *measures)),
        [expected],
        tolerance=1e-7,
    )


def test_least_squares_recovers_coefficients_and_returns_null_for_degenerate_fits(
    either_mode,
):
    rng = random.Random(4)
    points = [(rng.random(), rng.uniform(60, 200)) for _ in range(40)]
    rows = [("plane", a, b, 3 + 2 * a - 0.5 * b) for a, b in points]
    rows += [("dependent", a, 7 - 3 * a, b) for a, b in points]
    rows += [("flat predictor", 0.3, b, a) for a, b in points] + [
        ("flat target", a, b, 0.3) for a, b in points
    ]
    df = small_table(
        either_mode, rows, "key string, a double, b double, y double"
    ).withColumn("n", lit(1))
    moments = pool_moments(
        df, ["key"], "n", list(combinations_with_replacement("aby", 2)), {}
    )
    fits = dict(
        tuples(linear.least_squares(moments, ["a", "b"], "y").select("key", "fit"))
    )
    assert list(fits.pop("plane")) == pytest.approx([3, 2, -0.5, 1])
    assert fits == dict.fromkeys(["dependent", "flat predictor", "flat target"])


def test_least_absolute_deviations_is_robust_to_outliers(spark):
    df = small_table(
        spark,
        [*((float(x), 2.0 * x) for x in range(1, 100)), (50.0, 5000.0)],
        "x double, y double",
    )
    assert linear.least_absolute_deviations(df, ["x"], "y", [1.0]) == pytest.approx(
        [2.0], abs=0.01
    )


def test_cooccurrence_aggregates_match_brute_force(shuffling_spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "MAX_BLOCK_ENTRIES", 40)
    rng = random.Random(6)
    matrix = [
        {
            column: rng.randrange(-3, 4)
            for column in rng.sample("abcdef", rng.randint(1, 4))
        }
        for _ in range(90)
    ]
    entries = [(i, *entry) for i, row in enumerate(matrix) for entry in row.items()]
    entries = small_table(shuffling_spark, entries, "row int, column string, value int")
    pairs = group_rows(
        (
            {"a": a, "b": b, "x": row[a], "y": row[b]}
            for row in matrix
            for a in row
            for b in row
        ),
        "a",
        "b",
    )
    assert_same_rows(
        tuples(
            cooccurrence.cross_products(
                entries, "row", "column", {"product": ("value", "value")}
            )
        ),
        [
            (*key, len(rows), float(sum(row["x"] * row["y"] for row in rows)))
            for key, rows in pairs.items()
        ],
    )
    assert_same_rows(
        tuples(cooccurrence.precedence_counts(entries, "row", "column", "value")),
        [
            (*key, len(rows), sum(row["x"] < row["y"] for row in rows))
            for key, rows in pairs.items()
        ],
    )


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(8)
    baskets = [sorted(rng.sample("abcdefgh", rng.randint(1, 7))) for _ in range(150)]
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, 5)
        for subset in combinations(basket, size)
    )
    expected = [
        (
            list(items),
            count,
            count / 150,
            count / 150 / float(np.prod([counts[(item,)] / 150 for item in items])),
        )
        for items, count in counts.items()
        if len(items) > 1 and count >= 18
    ]
    df = small_table(spark, enumerate(baskets), "id int, items array<string>")
    assert_same_rows(
        tuples(frequent_itemsets(df, "id", "items", 4, 0.12, baskets_per_block=70)),
        expected,
    )


def test_connected_components_handles_chain_and_star_graphs(spark):
    chain = random.Random(9).sample(range(100, 140), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(1, 30)),
        (70, 71),
        (71, 70),
        (80, 80),
    ]
    components = graphs.connected_components(small_table(spark, edges, "a int, b int"))
    groups = [chain, [50, *range(1, 30)], [70, 71]]
    assert_same_rows(
        tuples(components),
        [(node, min(group), len(group)) for group in groups for node in group],
    )


def test_nearest_sources_and_neighbour_counts_match_brute_force(shuffling_spark):
    groups = [
        ["a", "m"],
        ["b", "m", "n"],
        ["m", "n", "o"],
        ["o", "p"],
        ["x", "y"],
        ["z"],
        ["a", "m"],
    ]
    groups += [["b", f"leaf{i}"] for i in range(20)]
    memberships = graphs.group_memberships(
        small_table(shuffling_spark, zip(groups), "nodes array<string>"), "nodes"
    )
    adjacency = brute_force.build_adjacency(groups)
    sources = ["a", "b", "z"]

    result_df = graphs.nearest_sources(
        memberships, small_table(shuffling_spark, zip(sources), "node string")
    )
    expected = brute_force.nearest_sources(adjacency, sources)
    assert_same_rows(
        tuples(result_df), [(node, *nearest) for node, nearest in expected.items()]
    )
    counts = [
        (node, len(neighbours)) for node, neighbours in adjacency.items() if neighbours
    ]
    assert_same_rows(tuples(graphs.neighbour_counts(memberships)), counts)


@pytest.mark.parametrize("small_group", [1, 4])
def test_neighbour_counts_are_independent_of_small_group_threshold(spark, small_group):
    rng = random.Random(14)
    groups = [
        sorted(rng.sample(range(60), rng.choice([2, 3, 4, 9, 25]))) for _ in range(25)
    ]
    memberships = graphs.group_memberships(
        small_table(spark, zip(groups), "nodes array<int>"), "nodes"
    )
    counts = [
        (node, len(neighbours))
        for node, neighbours in brute_force.build_adjacency(groups).items()
    ]
    assert_same_rows(tuples(graphs.neighbour_counts(memberships, small_group)), counts)


def test_neighbour_counts_avoid_pair_explosion_for_large_overlapping_groups(spark):
    large_groups_df = spark.range(2).selectExpr(
        "sequence(25000 * id, 25000 * id + 49999) AS nodes"
    )
    pairs_df = spark.range(25_000, 50_000).selectExpr("array(-id, id)")
    counts = graphs.neighbour_counts(
        graphs.group_memberships(large_groups_df.union(pairs_df), "nodes")
    )
    assert_same_rows(
        tuples(counts.groupBy("neighbours").count()),
        [(1, 25_000), (49_999, 50_000), (75_000, 25_000)],
    )


def test_nearest_sources_plan_stays_bounded_on_long_chain(spark):
    memberships = graphs.group_memberships(
        spark.range(20).selectExpr("array(id, id + 1) AS nodes"), "nodes"
    )
    result_df = graphs.nearest_sources(memberships, spark.range(1).toDF("node"))
    assert get_query_plan(result_df).count("Location:") <= graphs.MAX_LEVEL_TABLES
    assert_same_rows(tuples(result_df), [(node, node, 0) for node in range(21)])


@pytest.mark.parametrize("size", [4, 300], ids=["connected", "almost no edges"])
def test_pagerank_matches_reference_power_iteration(spark, size):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (1, 0, 1), (2, 3, 2), (2, 1, 1)]
    weights = np.zeros((size, size))
    scores = np.full(size, 1 / size)
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[3:] = 1
    for _ in range(300):
        scores = 0.15 / size + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    edges_df = small_table(spark, edges, "source long, target long, weight int")
    ranks_df = graphs.pagerank(spark.range(size).toDF("node"), edges_df)
    assert_same_rows(tuples(ranks_df), enumerate(scores.tolist()), tolerance=1e-9)


@pytest.mark.parametrize("candidate_count", [0, 3, 400])
def test_nearest_neighbours_are_exact_across_cells_with_ties_and_duplicate_points(
    spark, candidate_count
):
    rng = np.random.default_rng(10)
    queries = np.vstack([rng.integers(-2, 12, (60, 2)), [[5, 5], [900, -900]]]).astype(
        float
    )
    candidates = rng.integers(0, 10, (candidate_count, 2)).astype(float)
    candidates[::3] = 5.0
    schema = "id int, vector array<double>"
    input_dfs = (
        small_table(spark, enumerate(vectors.tolist()), schema)
        for vectors in (queries, candidates)
    )

    expected = []
    for query_id, query in enumerate(queries):
        ranked = sorted(
            (float(np.linalg.norm(query - point)), point_id)
            for point_id, point in enumerate(candidates)
        )
        expected += [
            (query_id, rank, point_id, distance)
            for rank, (distance, point_id) in enumerate(ranked[:4], 1)
        ]
    assert_same_rows(
        tuples(nearest_neighbours(*input_dfs, dimensions=2, k=4, cell_size=8)), expected
    )


def make_blobs():
    rng = np.random.default_rng(12)
    centres = [(0, 0), (0, 500), (1, 0), (1, 500)]
    return [
        (blob, *(centres[blob] + rng.normal(0, (0.02, 10))).tolist(), 7.0)
        for blob in [0, 1, 2, 3] * 30
    ]


def test_kmeans_recovers_blobs_regardless_of_feature_scale_and_partitioning(
    spark, tmp_path
):
    df = small_table(spark, make_blobs(), "blob int, x double, y double, flat double")
    model = kmeans.fit_clusters(df, ["x", "y", "flat"], 4)
    labels = set(tuples(model.assign(df).select("blob", "cluster")))
    assert sorted(cluster for _, cluster in labels) == [0, 1, 2, 3]

    refitted_model = kmeans.fit_clusters(df.repartition(5, "y"), ["x", "y", "flat"], 4)
    assert set(tuples(refitted_model.assign(df).select("blob", "cluster"))) == labels
    model.save(spark, str(tmp_path))
    assert kmeans.ClusterModel.load(spark, str(tmp_path)) == model


@pytest.mark.parametrize("distinct", [0, 1, 3, 5])
def test_kmeans_caps_cluster_count_at_distinct_point_count(spark, distinct):
    values = [float(value) for value in range(distinct)] + [0.0] * 50 * bool(distinct)
    df = small_table(spark, zip(values), "x double")
    clusters = {
        row["cluster"] for row in records(kmeans.fit_clusters(df, ["x"], 4).assign(df))
    }
    assert clusters == set(range(min(distinct, 4)))


def test_empty_clusters_are_reseeded_with_farthest_points(spark):
    points = small_table(spark, zip([0.0, 1.0, 5.0, 9.0]), "x double")
    model = kmeans.ClusterModel(kmeans.Scaler(("x",), (1.0,)), ((0.5,),))
    assert kmeans.fill_empty_clusters(model, points, 3).centres == (
        (9.0,),
        (5.0,),
        (0.5,),
    )


def test_recommendations_recover_held_out_items_regardless_of_block_size(spark):
    rng = random.Random(13)
    likes = {
        f"user{i}": [f"item{i % 3}-{item}" for item in range(20)] for i in range(18)
    }
    held_out = {user: set(rng.sample(items, 3)) for user, items in likes.items()}
    train = [
        (user, item, rng.uniform(1, 2))
        for user in likes
        for item in likes[user]
        if item not in held_out[user]
    ]
    train_df = small_table(spark, train, "user string, item string, strength double")

    recs = records(recommend(train_df, 3))
    assert {
        user: {row["item"] for row in rows}
        for user, rows in group_rows(recs, "user").items()
    } == held_out
    assert_same_rows(records(recommend(train_df, 3, max_block_entries=200)), recs)


def test_recommendations_for_many_users_match_global_reference_model(spark):
    rng = np.random.default_rng(15)
    strengths = rng.uniform(1, 2, (40, 600)) * (rng.random((40, 600)) < 0.4)
    rows = [
        (f"{user:03d}", f"{item:02d}", strengths[item, user])
        for item, user in np.argwhere(strengths).tolist()
    ]
    gram = strengths.T @ strengths
    precision = np.linalg.inv(gram + np.diag(gram).mean() * np.eye(600))
    scores = np.where(
        strengths > 0,
        -np.inf,
        strengths @ (np.eye(600) - precision / np.diag(precision)),
    )

    recs_df = recommend(
        small_table(spark, rows, "user string, item string, strength double"), 1
    )
    expected = [
        (f"{user:03d}", 1, f"{row.argmax():02d}", row.max())
        for user, row in enumerate(scores.T)
    ]
    assert_same_rows(tuples(recs_df), expected)
