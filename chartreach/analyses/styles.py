"""Musical styles: clustering of tracks and markets by audio features, and track similarity search.

``tracks`` is always a materialized table with one row per ``track_id`` and its audio features.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, inline, lit, struct

from chartreach.analyses.cohort import Cohort
from chartreach.analyses.entries import has_positive_streams
from chartreach.analyses.questions import (
    MIN_REGION_ROWS,
    mean_span_aggregates,
    compute_regional_means,
)
from chartreach.functions.statistics import mean, round_for_ranking
from chartreach.functions.text import is_global_region
from chartreach.operators.joins import join_with_fixed_salt
from chartreach.operators.kmeans import (
    ClusterModel,
    Scaler,
    fit_cluster_range,
    fit_clusters,
)
from chartreach.operators.linear import principal_components
from chartreach.operators.neighbours import nearest_neighbours
from chartreach.schemas import AUDIO_VALUES, STYLE_VALUES
from chartreach.sources.scratch import materialize
from chartreach.sources.tables import small_table

STYLE_COUNT = 4


def track_vectors(tracks: DataFrame) -> DataFrame:
    """Build each track's style feature vector, both raw and scaled by each feature's standard deviation."""
    scaled = Scaler.fit(tracks, STYLE_VALUES).vector()
    return tracks.select(
        "track_id",
        array(*STYLE_VALUES).alias("raw_values"),
        scaled.alias("scaled_values"),
    )


def fit_styles(tracks: DataFrame, num_clusters: int = STYLE_COUNT) -> ClusterModel:
    """Fit k-means on the scaled style features. Tracks are weighted equally, regardless of how often they charted."""
    return fit_clusters(tracks, STYLE_VALUES, num_clusters)


def assign_styles(model: ClusterModel, tracks: DataFrame) -> DataFrame:
    return model.assign(tracks).select("track_id", *STYLE_VALUES, "cluster")


def cluster_summary(assignments: DataFrame) -> DataFrame:
    """Return each cluster's track count and unscaled audio feature means."""
    means = (mean(name).alias(f"avg_{name}") for name in STYLE_VALUES[:4])
    return (
        assignments.groupBy("cluster")
        .agg(*means, count("*").alias("track_count"))
        .orderBy("cluster")
    )


def cluster_region_streams(chart_rows: DataFrame, assignments: DataFrame) -> DataFrame:
    """Sum streams by cluster and region, pre-aggregating per track before joining the cluster assignments."""
    per_track = chart_rows.groupBy("track_id", "region").agg(
        F.sum("streams").alias("streams")
    )
    joined = per_track.join(assignments.select("track_id", "cluster"), "track_id")
    totals = joined.groupBy("cluster", "region").agg(
        F.sum("streams").alias("total_streams")
    )
    return totals.orderBy("cluster", desc("total_streams"), "region")


def region_style_affinity(chart_rows: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute each style's ``share`` of a country's positive streams and its ``lift`` over the all-country share.

    Raw totals mostly reflect market size. A lift above 1 means the style is overrepresented in that market.
    """
    totals = cluster_region_streams(
        chart_rows.where(has_positive_streams() & ~is_global_region()), assignments
    )
    streams = col("total_streams").cast("double")
    # The window input is small: one row per style and country.
    region_total, style_total, grand_total = (
        F.sum(streams).over(Window.partitionBy(*keys))
        for keys in (["region"], ["cluster"], [])
    )
    share = streams / region_total
    lift = share / (style_total / grand_total)
    return totals.select(
        "region", "cluster", "total_streams", share.alias("share"), lift.alias("lift")
    )


def longevity_by_style(spans: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute chart longevity (question 1) per style and region."""
    joined = join_with_fixed_salt(
        spans,
        assignments.select("track_id", "cluster"),
        ["track_id"],
        ["title", "region"],
    )
    means = joined.groupBy("cluster", "region").agg(
        *mean_span_aggregates(), count("*").alias("track_count")
    )
    return means.orderBy("cluster", desc("avg_chart_days"), "region")


def cluster_count_sweep(
    tracks: DataFrame, k_values: Iterable[int] = range(2, 9)
) -> DataFrame:
    """Fit a style model for each ``k`` and return its centroids, cluster sizes and costs, scoring all in one pass."""
    schema = "k int, cluster int, centre array<double>"
    fitted = fit_cluster_range(tracks, STYLE_VALUES, k_values)
    models = {k: model for k, model in fitted.items() if len(model.centres) == k}
    if not models:
        return small_table(
            tracks.sparkSession, [], f"{schema}, track_count bigint, cost double"
        )

    predictions = (
        struct(lit(k).alias("k"), model.nearest().alias("nearest"))
        for k, model in models.items()
    )
    costs = (
        tracks.select(inline(array(*predictions)))
        .groupBy("k", "nearest.cluster")
        .agg(
            count("*").alias("track_count"),
            F.sum("nearest.squared_distance").alias("cost"),
        )
    )
    centroids = [
        (k, *indexed_centroid)
        for k, model in models.items()
        for indexed_centroid in enumerate(model.centres)
    ]
    summary = small_table(tracks.sparkSession, centroids, schema).join(
        costs, ["k", "cluster"], "left"
    )
    return summary.fillna(0).orderBy("k", "cluster")


def score_catalogue(
    model: ClusterModel, catalogue: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Assign a style to every catalogue track and flag those in ``tracks``, the model's training set."""
    cohort_tracks = tracks.select("track_id", lit(True).alias("in_cohort"))
    scored = (
        model.assign(catalogue)
        .join(cohort_tracks, "track_id", "left")
        .fillna({"in_cohort": False})
    )
    return scored.select("track_id", "in_cohort", "cluster", "distance")


def find_similar_tracks(
    tracks: DataFrame, catalogue: DataFrame, num_neighbours: int = 10
) -> DataFrame:
    """Find each track's exact nearest neighbours in the catalogue by style features, excluding the track itself."""
    point_columns = col("track_id").alias("id"), Scaler.fit(
        tracks, STYLE_VALUES
    ).vector().alias("vector")
    other_tracks = catalogue.join(tracks, "track_id", "left_anti")
    neighbours = nearest_neighbours(
        tracks.select(*point_columns),
        other_tracks.select(*point_columns),
        len(STYLE_VALUES),
        num_neighbours,
    )
    return neighbours.withColumnRenamed("id", "track_id")


def region_taste_clusters(
    cohort: Cohort, num_clusters: int = 4, min_rows: int = MIN_REGION_ROWS
) -> DataFrame:
    """Cluster regions by the mean audio features of their chart rows. Regions are weighted equally."""
    regions = compute_regional_means(cohort, STYLE_VALUES).where(
        col("region").isNotNull() & (col("cnt") >= min_rows)
    )
    means = (round_for_ranking(name).alias(name) for name in STYLE_VALUES)
    profiles = materialize(regions.select("region", *means), "profiles")
    return (
        fit_clusters(profiles, STYLE_VALUES, num_clusters)
        .assign(profiles)
        .select("region", *STYLE_VALUES, "cluster")
    )


def compute_audio_pca(
    catalogue: DataFrame, num_components: int = 3, min_tracks: int = 10
) -> DataFrame:
    """Compute the principal components of the nine standardized audio features."""
    return principal_components(catalogue, AUDIO_VALUES, num_components, min_tracks)
