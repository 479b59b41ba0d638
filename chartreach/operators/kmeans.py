"""Reproducible k-means clustering on columns scaled to unit standard deviation.

Models are fitted with MLlib. A fitted model holds only standard deviations and centres, and is applied as a
plain column expression, so it works on both batch and streaming DataFrames.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import starmap

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_min,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    sqrt,
)

from chartreach.functions.sql import identifier
from chartreach.functions.statistics import TIE_DECIMALS, deviation
from chartreach.parallelism import run_concurrently
from chartreach.sources.tables import scan_parquet, small_table, write_parquet

POINTS_PER_PARTITION = 50_000

Vector = tuple[float, ...]


@dataclass(frozen=True)
class Scaler:
    """Divides each column by its sample standard deviation, without centring. A constant column becomes 0."""

    columns: tuple[str, ...]
    deviations: Vector

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str]) -> Scaler:
        return cls(
            tuple(columns),
            tuple(rows.agg(*(deviation(name) for name in columns)).first()),
        )

    def values_sql(self) -> list[str]:
        scales = zip(map(identifier, self.columns), self.deviations)
        return [f"{name} / {stddev!r}D" if stddev else "0D" for name, stddev in scales]

    def vector(self) -> Column:
        return expr(f"array({', '.join(self.values_sql())})")


@dataclass(frozen=True)
class ClusterModel:
    """Cluster centres in scaled feature space. A cluster's ID is its index in ``centres``."""

    scaler: Scaler
    centres: tuple[Vector, ...]

    _LAYOUT = (
        "columns array<string>, deviations array<double>, centres array<array<double>>"
    )

    def nearest(self) -> Column:
        """Return a struct of the nearest ``cluster`` and the ``squared_distance`` to it. Ties go to the lowest ID."""

        def build_distance_sql(cluster_id: int, centre: Vector) -> str:
            squared_diffs = (
                f"pow({value} - ({coordinate!r}D), 2)"
                for value, coordinate in zip(self.scaler.values_sql(), centre)
            )
            return f"struct({' + '.join(squared_diffs)}, {cluster_id})"

        distances = expr(
            f"array({', '.join(starmap(build_distance_sql, enumerate(self.centres)))})"
        )
        return array_min(
            distances.cast("array<struct<squared_distance: double, cluster: int>>")
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's ``cluster`` and ``distance`` to its centre. A model fitted on empty input returns no rows."""
        scored = rows.where(lit(bool(self.centres))).withColumn(
            "_nearest", self.nearest()
        )
        return scored.select(
            *rows.columns,
            "_nearest.cluster",
            sqrt("_nearest.squared_distance").alias("distance"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        parameters = (self.scaler.columns, self.scaler.deviations, self.centres)
        write_parquet(small_table(spark, [parameters], self._LAYOUT), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClusterModel:
        columns, deviations, centres = scan_parquet(spark, path, cls._LAYOUT).first()
        return cls(
            Scaler(tuple(columns), tuple(deviations)), tuple(map(tuple, centres))
        )


def fit_clusters(
    rows: DataFrame,
    columns: Sequence[str],
    k: int,
    seed: int = 42,
    max_iterations: int = 20,
) -> ClusterModel:
    """Fit a single model with ``k`` clusters. See ``fit_cluster_range``."""
    return fit_cluster_range(rows, columns, [k], seed, max_iterations)[k]


def fit_cluster_range(
    rows: DataFrame,
    columns: Sequence[str],
    k_values: Iterable[int],
    seed: int = 42,
    max_iterations: int = 20,
) -> dict[int, ClusterModel]:
    """Fit a model for each k in ``k_values``. ``rows`` is read again for each, so pass a materialized table.

    No cluster is empty, and there are fewer than k only if there are fewer than k distinct rows. MLlib's
    initialization depends on partitioning and row order, so both are derived from the data alone.
    Cluster IDs are assigned in descending order of centre coordinates.
    """
    k_values = list(k_values)
    if any(k < 2 for k in k_values):
        raise ValueError(f"K-means needs at least two clusters, got {k_values}")
    num_points, *deviations = rows.agg(
        count_distinct(*columns), *map(deviation, columns)
    ).first()
    scaler = Scaler(tuple(columns), tuple(deviations))
    points = rows.groupBy(*columns).agg(count("*").alias("_weight"))

    def fit(k: int) -> ClusterModel:
        if num_points <= k:
            return _build_sorted_model(
                scaler, (row[0] for row in points.select(scaler.vector()).take(k))
            )
        partitioned = points.repartition(
            math.ceil(num_points / POINTS_PER_PARTITION), *columns
        ).sortWithinPartitions(*columns)
        estimator = KMeans(k=k, seed=seed, maxIter=max_iterations, weightCol="_weight")
        fitted = estimator.fit(
            partitioned.select(
                array_to_vector(scaler.vector()).alias("features"), "_weight"
            )
        )
        clusters = zip(fitted.clusterCenters(), fitted.summary.clusterSizes)
        non_empty_centres = [
            centre.round(TIE_DECIMALS).tolist()
            for centre, cluster_size in clusters
            if cluster_size
        ]
        return fill_empty_clusters(
            _build_sorted_model(scaler, non_empty_centres), points, k
        )

    return dict(
        zip(
            k_values,
            run_concurrently(rows.sparkSession, [partial(fit, k) for k in k_values]),
        )
    )


def fill_empty_clusters(model: ClusterModel, points: DataFrame, k: int) -> ClusterModel:
    """Add the point farthest from its centre as a new centre until there are ``k`` non-empty clusters."""
    while len(model.centres) < k:
        scored = model.assign(points).select(
            "distance", model.scaler.vector().alias("vector")
        )
        farthest = scored.orderBy(desc("distance"), "vector").first()
        if not farthest["distance"] > 0:
            break
        model = _build_sorted_model(model.scaler, [*model.centres, farthest["vector"]])
        non_empty_clusters = model.assign(points).select("cluster").distinct().take(k)
        model = _build_sorted_model(
            model.scaler, [model.centres[row["cluster"]] for row in non_empty_clusters]
        )
    return model


def _build_sorted_model(
    scaler: Scaler, centres: Iterable[Sequence[float]]
) -> ClusterModel:
    return ClusterModel(scaler, tuple(sorted(set(map(tuple, centres)), reverse=True)))
