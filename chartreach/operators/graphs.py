"""Join-based graph algorithms. Each pass is materialized to scratch storage, so executor loss recomputes one pass."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from chartreach.operators.joins import join_with_fixed_salt, join_lookup
from chartreach.sources.scratch import (
    MeasuredTable,
    materialize,
    materialize_with_stats,
)

# Groups of up to this many nodes are small enough to expand into pairs with a self-join.
SMALL_GROUP = 16
# Breadth-first search compacts its completed levels once they span more than this many tables.
MAX_LEVEL_TABLES = 8
# Number of PageRank iterations between materializations of the scores.
STEPS_PER_PASS = 5
# Self-loop probability of the teleport node. Without it, scores would oscillate on graphs with few edges.
_SELF_LOOP_PROBABILITY = 0.25


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` and its ``size`` for each ``node`` linked to another by an edge (``a``, ``b``).

    A component's ID is its smallest node. Each pass merges every node into one of its neighbours and
    relabels the edges with the merged nodes. Using a new hash each pass shrinks any graph, including long
    chains, by a constant factor per pass (randomised contraction: Bögeholz, Brand and Todor, ICDE 2020).
    """
    remaining_edges = materialize_with_stats(_to_undirected(edges), "edges")
    leader_mappings: list[MeasuredTable] = []
    while remaining_edges.count or not leader_mappings:
        leader_mappings.append(
            materialize_with_stats(
                _choose_leaders(remaining_edges.rows, len(leader_mappings)), "leaders"
            )
        )
        remaining_edges = materialize_with_stats(
            _to_undirected(
                _replace_with_leaders(
                    _replace_with_leaders(
                        remaining_edges.rows, "a", leader_mappings[-1]
                    ),
                    "b",
                    leader_mappings[-1],
                )
            ),
            "edges",
        )

    leaders = leader_mappings.pop()
    while leader_mappings:
        leaders = materialize_with_stats(
            _replace_with_leaders(leader_mappings.pop().rows, "leader", leaders),
            "leaders",
        )
    components = leaders.rows.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return join_with_fixed_salt(leaders.rows, components, ["leader"], ["node"]).drop(
        "leader"
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_leaders(edges: DataFrame, pass_number: int) -> DataFrame:
    def build_priority(endpoint: str) -> Column:
        # The first pass orders by node ID, which immediately collapses a star centred on its smallest node.
        rank = xxhash64(lit(pass_number), endpoint) if pass_number else lit(0)
        return struct(rank.alias("rank"), col(endpoint).alias("node"))

    min_priority = least(build_priority("a"), build_priority("b"))
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), min_priority.alias("best")
    )
    return endpoints.groupBy("node").agg(F.min("best")["node"].alias("leader"))


def _replace_with_leaders(
    df: DataFrame, node_col: str, leaders: MeasuredTable
) -> DataFrame:
    """Replace each node in ``node_col`` with its leader, if it has one."""
    joined = join_lookup(
        df,
        leaders.renamed(leader="_leader").renamed(node=node_col),
        [node_col],
        "left",
        df.columns,
    )
    return joined.withColumn(node_col, coalesce("_leader", node_col)).select(
        *df.columns
    )


def group_memberships(groups: DataFrame, members_col: str) -> DataFrame:
    """Build a graph in which each sorted array of distinct nodes in ``members_col`` forms a clique.

    The graph is stored as (``group``, ``size``, ``node``) rows, which is linear in group size. The task that
    assigns a group's ID also writes all its rows, so a retry cannot mix IDs from different attempts.
    """
    distinct_groups = groups.where(size(members_col) > 1).select(members_col).distinct()
    with_ids = distinct_groups.select(
        monotonically_increasing_id().alias("group"),
        size(members_col).alias("size"),
        members_col,
    )
    return materialize(
        with_ids.select("group", "size", explode(members_col).alias("node")),
        "memberships",
    )


def neighbour_counts(
    memberships: DataFrame, max_small_group_size: int = SMALL_GROUP
) -> DataFrame:
    """Count the distinct ``neighbours`` of each ``node``.

    Nodes in the same set of large groups share a signature (``kind``), and their neighbours in those groups are
    counted once per signature: the largest group (``home``) contributes its size, and the other groups contribute
    only the signatures missing from it. This keeps the cost of huge groups linear in their size, even when they
    overlap. Small groups then add the few neighbours not already counted through a large group.
    """
    large = memberships.where(col("size") > max_small_group_size)
    small = memberships.where(col("size") <= max_small_group_size)
    # Identify each node's set of large groups by a 128-bit hash.
    signature = struct(
        *(bit_xor(xxhash64(lit(half), "group")).alias(half) for half in ("high", "low"))
    )
    node_signatures = large.groupBy("node").agg(
        signature.alias("kind"), F.max(struct("size", "group")).alias("home")
    )
    node_signatures = materialize_with_stats(
        node_signatures.selectExpr(
            "node", "kind", "home.group AS home", "home.size AS home_size"
        ),
        "kinds",
    )
    signature_counts = (
        join_lookup(large, node_signatures, ["node"], spread_by=["group"])
        .groupBy("group", "kind", "home")
        .count()
    )
    signature_counts = materialize(signature_counts, "kinds")

    other_signatures = signature_counts.selectExpr(
        "group", "kind AS other_kind", "count"
    )
    in_largest_group = other_signatures.selectExpr("group AS home", "other_kind")
    signature_pairs = join_with_fixed_salt(
        signature_counts.where("group != home").drop("count"),
        other_signatures,
        ["group"],
        ["kind"],
    ).drop("group")
    outside_largest_group = materialize(
        signature_pairs.distinct().join(
            in_largest_group, ["home", "other_kind"], "left_anti"
        ),
        "kinds",
    )
    outside_counts = outside_largest_group.groupBy("kind").agg(
        F.sum("count").alias("away")
    )
    with_outside_counts = join_with_fixed_salt(
        node_signatures.rows, outside_counts, ["kind"], ["node"], "left"
    )
    large_group_degrees = with_outside_counts.select(
        "node", (col("home_size") - 1 + zeroifnull("away")).alias("count")
    )

    small_with_signatures = join_lookup(
        small, node_signatures, ["node"], "left", ["group"]
    ).select("group", "node", "kind", "home")
    pairs = small_with_signatures.join(
        small_with_signatures.selectExpr(
            "group", "node AS other", "kind AS other_kind"
        ),
        "group",
    )
    pairs = pairs.where("node != other").drop("group").distinct()
    both_in_large = col("kind").isNotNull() & col("other_kind").isNotNull()
    uncounted_pairs = pairs.where(both_in_large).join(
        in_largest_group, ["home", "other_kind"], "left_anti"
    )
    uncounted_pairs = uncounted_pairs.join(
        outside_largest_group, ["kind", "other_kind"], "left_anti"
    ).unionByName(pairs.where(~both_in_large))
    return (
        large_group_degrees.union(uncounted_pairs.select("node", lit(1)))
        .groupBy("node")
        .agg(F.sum("count").alias("neighbours"))
    )


def nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node``'s nearest ``source`` and distance in ``hops``. Ties go to the smallest source.

    Runs a multi-source breadth-first search with no depth limit. A level's neighbours can only be in the
    previous, current or next level, so older levels need not be read again. Visited groups are pruned each
    time the depth doubles.
    """
    frontier = materialize_with_stats(
        sources.selectExpr("node", "0 AS hops", "node AS source").distinct(), "level"
    )
    recent_levels = [frontier.rows]
    completed_levels = [frontier]
    hops = 0
    while frontier.count:
        hops += 1
        frontier_memberships = join_lookup(
            memberships, frontier, ["node"], spread_by=["group"]
        )
        frontier_groups = frontier_memberships.groupBy("group").agg(
            F.min("source").alias("source")
        )
        neighbours = join_with_fixed_salt(
            memberships, frontier_groups, ["group"], ["node"]
        ).selectExpr("node", f"{hops} hops", "source")
        nearest = reduce(DataFrame.union, recent_levels, neighbours).groupBy("node")
        nearest = nearest.agg(
            F.min("hops").alias("hops"), F.min("source").alias("source")
        )
        frontier = materialize_with_stats(nearest.where(col("hops") == hops), "level")
        if frontier.count and hops > 1 and hops.bit_count() == 1:
            memberships = _drop_visited_groups(
                memberships, _union_tables(completed_levels)
            )
        recent_levels = [recent_levels[-1], frontier.rows]
        completed_levels = _compact_tables([*completed_levels, frontier])
    return _union_tables(completed_levels)


def _drop_visited_groups(memberships: DataFrame, visited_nodes: DataFrame) -> DataFrame:
    visited_groups = (
        memberships.join(visited_nodes, "node", "left_semi").select("group").distinct()
    )
    return materialize(
        join_with_fixed_salt(
            memberships, visited_groups, ["group"], ["node"], "left_anti"
        ),
        "memberships",
    )


def _union_tables(tables: list[MeasuredTable]) -> DataFrame:
    return reduce(DataFrame.union, (table.rows for table in tables))


def _compact_tables(tables: list[MeasuredTable]) -> list[MeasuredTable]:
    """Merge the smaller half of the tables into one if there are more than ``MAX_LEVEL_TABLES``."""
    if len(tables) <= MAX_LEVEL_TABLES:
        return tables
    by_size = sorted(tables, key=lambda table: table.count)
    num_to_merge = len(tables) // 2 + 1
    return [
        materialize_with_stats(_union_tables(by_size[:num_to_merge]), "levels"),
        *by_size[num_to_merge:],
    ]


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each ``node``'s weighted PageRank ``score`` by power iteration. Scores sum to 1.

    ``edges`` must have one row per ``source`` and ``target``, with a positive ``weight``. Dangling nodes
    teleport uniformly to any node. Both inputs are read several times, so pass materialized tables.

    Teleports go through a virtual node that links to all others. This preserves the relative scores of the real
    nodes and makes each iteration a plain join and sum, with no total to collect between iterations.
    """
    num_nodes = nodes.count()
    transitions = materialize(
        _build_transitions(nodes, edges, num_nodes, damping), "steps"
    )
    scores = nodes.select(
        struct("node").alias("state"), lit(1 / max(num_nodes, 1)).alias("score")
    )
    is_real_node = col("state.node").isNotNull()
    total = 1.0
    delta = math.inf if num_nodes else 0.0
    while delta > tolerance:
        next_scores = scores
        for _ in range(STEPS_PER_PASS):
            contributions = join_with_fixed_salt(
                transitions, next_scores, ["state"], ["next"]
            ).groupBy(col("next").alias("state"))
            next_scores = contributions.agg(
                F.sum(col("score") * col("chance")).alias("score")
            )
        materialized = materialize(
            next_scores.join(scores.toDF("state", "before"), "state", "left"), "scores"
        )
        previous_total = total
        total = materialized.where(is_real_node).agg(F.sum("score")).first()[0]
        difference = F.abs(col("score") / total - col("before") / previous_total)
        scores = materialized.drop("before")
        delta = materialized.where(is_real_node).agg(F.sum(difference)).first()[0]
    return scores.where(is_real_node).select(
        "state.node", (col("score") / total).alias("score")
    )


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, num_nodes: int, damping: float
) -> DataFrame:
    """Build the transition probabilities (``chance``) from ``state`` to ``next``. A null node is the teleport node."""

    def select_transitions(
        df: DataFrame, source: Column | str, target: Column | str, probability: Column
    ) -> DataFrame:
        transitions = df.select(source, target, probability).toDF(
            "source", "target", "chance"
        )
        return transitions.selectExpr(
            "struct(source AS node) AS state",
            "struct(target AS node) AS next",
            "chance",
        )

    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    edges_with_totals = join_with_fixed_salt(edges, out_weights, ["source"], ["target"])
    nodes_with_totals = nodes.join(
        out_weights.withColumnRenamed("source", "node"), "node", "left"
    )
    teleport_node = lit(None).cast(nodes.schema["node"].dataType)
    return (
        select_transitions(
            edges_with_totals,
            "source",
            "target",
            damping * col("weight") / col("total"),
        )
        .union(
            select_transitions(
                nodes_with_totals,
                "node",
                teleport_node,
                when(col("total").isNull(), 1.0).otherwise(1 - damping),
            )
        )
        .union(
            select_transitions(
                nodes,
                teleport_node,
                "node",
                lit((1 - _SELF_LOOP_PROBABILITY) / max(num_nodes, 1)),
            )
        )
        .union(
            select_transitions(
                nodes.limit(1),
                teleport_node,
                teleport_node,
                lit(_SELF_LOOP_PROBABILITY),
            )
        )
    )
