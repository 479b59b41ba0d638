"""An exact k-nearest-neighbour join for low-dimensional vectors, where both inputs can be of any size.

Candidates are partitioned into cells of bounded size by splitting at quantiles, one axis at a time. Each query
first searches its own cell to get an upper bound on the distance to its k-th neighbour, and then searches
only the other cells within that distance.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    transform,
    when,
    zeroifnull,
)

from chartreach.operators.joins import join_lookup
from chartreach.operators.ranking import top_k_per_group
from chartreach.sources.scratch import (
    MeasuredTable,
    materialize,
    materialize_with_stats,
)

CELL_SIZE = 2_000
MAX_SPLITS_PER_AXIS = 7
QUERIES_PER_GROUP = 5_000
DISTANCES_PER_STEP = 50_000
# Widens the search radius so that rounding error cannot exclude a candidate exactly on the boundary.
EDGE_MARGIN = 1 + 1e-9
# Upper bound on the rounding error of a squared distance, relative to the squared norms used to compute it.
ROUNDING_TOLERANCE = 1e-13


@dataclass(frozen=True)
class _Split:
    """One level of the partition tree: the split points (``cuts``) of each oversized ``cell`` along one axis."""

    axis: int
    cuts: MeasuredTable

    def descend(self, df: DataFrame, radius: Column) -> DataFrame:
        """Route each row to every child of its cell that lies within ``radius`` along the axis."""

        def get_child_index(coordinate: Column) -> Column:
            return zeroifnull(
                array_size(F.filter("cuts", lambda cut: cut < coordinate))
            )

        x = col("vector")[self.axis]
        joined_df = join_lookup(df, self.cuts, ["cell"], "left", spread_by=["id"])
        exploded_df = joined_df.withColumn(
            "_part",
            explode(sequence(get_child_index(x - radius), get_child_index(x + radius))),
        )
        return exploded_df.withColumn("cell", concat_ws(".", "cell", "_part")).select(
            *df.columns
        )


def nearest_neighbours(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    dimensions: int,
    k: int,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Find each query's ``k`` nearest candidates: ``id``, ``position``, ``neighbour_id`` and Euclidean ``distance``.

    Both inputs must have a unique ``id`` and a finite ``vector``. Ties are broken by ascending ``neighbour_id``.
    """
    # Among candidates with identical vectors, only the k smallest ids can ever be returned.
    points_df = top_k_per_group(candidates_df, ["vector"], ["id"], k).select(
        "id", "vector", lit("").alias("cell")
    )
    points_df, splits = _partition_into_cells(
        materialize(points_df, "points"), dimensions, cell_size
    )

    unbounded_df = queries_df.select("id", "vector", lit(math.inf).alias("radius"))
    initial_probes_df = materialize(
        _route_queries(unbounded_df, splits, lit(0.0)), "probes"
    )
    neighbours_df = _search_cells(initial_probes_df, points_df, k)
    if splits:
        neighbours_df = materialize(neighbours_df, "neighbours")
        bounds_df = neighbours_df.groupBy("id").agg(
            when(count("*") >= k, F.max("distance") * EDGE_MARGIN).alias("bound")
        )
        bounded_df = initial_probes_df.join(bounds_df, "id", "left").select(
            "id",
            "vector",
            coalesce("bound", "radius").alias("radius"),
            col("cell").alias("home"),
        )
        extra_probes_df = (
            _route_queries(bounded_df, splits, col("radius"))
            .where(col("cell") != col("home"))
            .drop("home")
        )
        neighbours_df = neighbours_df.unionByName(
            _search_cells(materialize(extra_probes_df, "probes"), points_df, k)
        )
    ranked_df = top_k_per_group(neighbours_df, ["id"], ["distance", "neighbour_id"], k)
    return ranked_df.select("id", "position", "neighbour_id", "distance")


def _partition_into_cells(
    points_df: DataFrame, dimensions: int, cell_size: int
) -> tuple[DataFrame, list[_Split]]:
    """Split cells until none exceeds twice ``cell_size`` points, or the largest cannot be split on any axis."""
    splits: list[_Split] = []
    max_size, stalled_axes = points_df.count(), 0
    while max_size > 2 * cell_size and stalled_axes < dimensions:
        axis = len(splits) % dimensions
        num_children = min(MAX_SPLITS_PER_AXIS + 1, math.ceil(max_size / cell_size))
        splits.append(
            _Split(
                axis,
                materialize_with_stats(
                    _quantile_splits(points_df, axis, num_children, 2 * cell_size),
                    "cuts",
                ),
            )
        )
        points_df = materialize(splits[-1].descend(points_df, lit(0.0)), "points")
        prev_max_size = max_size
        max_size = points_df.groupBy("cell").count().agg(F.max("count")).first()[0]
        stalled_axes = stalled_axes + 1 if max_size == prev_max_size else 0
    return points_df, splits


def _quantile_splits(
    points_df: DataFrame, axis: int, num_children: int, max_points: int
) -> DataFrame:
    x = col("vector")[axis]
    cell_stats_df = points_df.groupBy("cell").agg(
        count("*").alias("points"),
        F.min(x).alias("low"),
        F.max(x).alias("high"),
        percentile_approx(
            x, [i / num_children for i in range(1, num_children)], 200
        ).alias("quantiles"),
    )
    # Splitting at the maximum would separate nothing, so cap split points just below it.
    max_cut = col("high") - (F.abs("high") + 1) * 1e-15
    cuts = array_distinct(transform("quantiles", lambda cut: least(cut, max_cut)))
    oversized_df = cell_stats_df.where(col("points") > max_points)
    return oversized_df.select(
        "cell", F.filter(cuts, lambda cut: cut >= col("low")).alias("cuts")
    )


def _route_queries(
    queries_df: DataFrame, splits: Sequence[_Split], radius: Column
) -> DataFrame:
    probes_df = queries_df.withColumn("cell", lit(""))
    for split in splits:
        probes_df = split.descend(probes_df, radius)
    return probes_df


def _search_cells(probes_df: DataFrame, points_df: DataFrame, k: int) -> DataFrame:
    """Find each probe's nearest candidates within its cell. Cells with many probes are salted to limit skew."""
    salt_counts_df = probes_df.groupBy("cell").agg(
        ceil(count("*") / QUERIES_PER_GROUP).cast("int").alias("lanes")
    )
    salted_probes_df = join_lookup(
        probes_df, salt_counts_df, ["cell"], spread_by=["id"]
    ).select(
        "cell", pmod(F.hash("id"), col("lanes")).alias("lane"), "id", "vector", "radius"
    )
    replicated_points_df = points_df.join(salt_counts_df, "cell").select(
        "cell",
        explode(sequence(lit(0), col("lanes") - 1)).alias("lane"),
        "id",
        "vector",
    )

    def search_cell(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        query_idx, candidate_idx, distances = _find_nearest(
            _to_matrix(queries), queries["radius"].to_numpy(), _to_matrix(candidates), k
        )
        return pa.table(
            {
                "id": queries["id"].take(query_idx),
                "neighbour_id": candidates["id"].take(candidate_idx),
                "distance": distances,
            }
        )

    query_id_type, candidate_id_type = (
        df.schema["id"].dataType.simpleString() for df in (probes_df, points_df)
    )
    cogrouped = salted_probes_df.groupBy("cell", "lane").cogroup(
        replicated_points_df.groupBy("cell", "lane")
    )
    return cogrouped.applyInArrow(
        search_cell,
        f"id {query_id_type}, neighbour_id {candidate_id_type}, distance double",
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)
        if len(table)
        else np.empty((0, 0))
    )


def _find_nearest(
    queries: np.ndarray, radii: np.ndarray, candidates: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return query indices, candidate indices and distances for each query's ``k`` nearest within its radius.

    Ties are included. The matrix product is fast but imprecise, so it is only used as a prefilter, with a tolerance.
    """
    results = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0))]
    if len(candidates) and len(queries):
        shifted_queries = queries - candidates[0]
        shifted_candidates = candidates - candidates[0]
        query_sq_norms = (shifted_queries**2).sum(axis=1)
        candidate_sq_norms = (shifted_candidates**2).sum(axis=1)
        tolerances = ROUNDING_TOLERANCE * (query_sq_norms + candidate_sq_norms.max())
        kth = min(k, len(candidates)) - 1
        batch_size = max(1, DISTANCES_PER_STEP // len(candidates))
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            # Squared distances minus the query's squared norm, which is constant across its candidates.
            partial_sq_dists = (
                candidate_sq_norms - 2 * shifted_queries[batch] @ shifted_candidates.T
            )
            thresholds = np.minimum(
                np.partition(partial_sq_dists, kth, axis=1)[:, kth],
                radii[batch] ** 2 - query_sq_norms[batch],
            )
            query_idx, candidate_idx = np.nonzero(
                ~(partial_sq_dists > (thresholds + tolerances[batch])[:, None])
            )
            distances = np.linalg.norm(
                queries[start + query_idx] - candidates[candidate_idx], axis=1
            )
            results.append((start + query_idx, candidate_idx, distances))
    return [np.concatenate(column) for column in zip(*results)]
