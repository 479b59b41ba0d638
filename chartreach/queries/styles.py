"""Clustering, similarity and prediction queries over track audio features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartreach.analyses import prediction, styles
from chartreach.analyses.cohort import one_row_per_track
from chartreach.analyses.entries import positive_streams
from chartreach.analyses.questions import chart_spans
from chartreach.operators.kmeans import ClusterModel
from chartreach.parallelism import run_concurrently
from chartreach.plans.clustering import publish_styles
from chartreach.queries import inputs
from chartreach.sources.scratch import materialize
from chartreach.study import DEFAULT_STUDY


def track_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort track's five style features, raw and scaled to unit standard deviation."""
    return styles.track_vectors(inputs.cohort_tracks(spark, data_dir))


def style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the tracks in the stored joined table into four styles and publish the results."""
    return publish_styles(spark, inputs.folder_with_joined_table(spark, data_dir))


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean audio features and size of each style cluster."""
    return styles.cluster_summary(_styled_tracks(spark, data_dir))


def cluster_region_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum streams by style cluster and region over all chart rows."""
    track_region_streams = inputs.load_cohort(spark, data_dir).totals(
        ["region"], {"streams": F.sum("streams")}
    )
    return styles.cluster_region_streams(
        *_materialize_with_styles(track_region_streams, data_dir)
    )


def cluster_region_one_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum streams by style cluster and region after deduplicating to one row per track."""
    deduplicated_df = one_row_per_track(inputs.load_cohort(spark, data_dir)).select(
        "track_id", "region", "streams"
    )
    return styles.cluster_region_streams(
        *_materialize_with_styles(deduplicated_df, data_dir)
    )


def region_style_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each style's share of streams in each country with its share across all countries."""
    track_region_streams = inputs.load_cohort(spark, data_dir).totals(
        ["region"], {"streams": F.sum(positive_streams())}
    )
    return styles.region_style_affinity(
        *_materialize_with_styles(track_region_streams, data_dir)
    )


def longevity_by_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chart longevity (question 1) for each style cluster."""
    return styles.longevity_by_style(
        *_materialize_with_styles(
            chart_spans(inputs.load_cohort(spark, data_dir)), data_dir
        )
    )


def cluster_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each style cluster's display name and normalized feature profile."""
    return inputs.build_report_from_result(
        cluster_summary(spark, data_dir), "cluster_profile_report"
    )


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit style models with two to eight clusters to help choose the cluster count."""
    return styles.cluster_count_sweep(inputs.cohort_tracks(spark, data_dir))


def score_catalog_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the style model, then score the whole catalogue."""
    tracks = inputs.cohort_tracks(spark, data_dir)
    model_path = inputs.empty_study_folder(spark).style_model
    styles.fit_styles(tracks).save(spark, model_path)
    model = ClusterModel.load(spark, model_path)
    return styles.score_catalogue(
        model, inputs.catalogue_tracks(spark, data_dir), tracks
    )


def similar_catalog_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each cohort track's ten nearest neighbours outside the cohort by audio features."""
    return styles.find_similar_tracks(
        inputs.cohort_tracks(spark, data_dir), inputs.catalogue_tracks(spark, data_dir)
    )


def region_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group markets into four clusters by the audio features of their charting cohort tracks."""
    return styles.region_taste_clusters(inputs.load_cohort(spark, data_dir))


def audio_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first three principal components of the catalogue's audio features."""
    return styles.compute_audio_pca(inputs.catalogue_tracks(spark, data_dir))


def wide_reach_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from audio features whether a newly charting track will reach five regions."""
    catalogue = inputs.catalogue_tracks(spark, data_dir)
    return prediction.wide_reach_classifier(
        inputs.charts(spark, data_dir), catalogue, DEFAULT_STUDY.year
    )


def _styled_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    tracks = inputs.cohort_tracks(spark, data_dir)
    return styles.assign_styles(styles.fit_styles(tracks), tracks)


def _materialize_with_styles(totals: DataFrame, data_dir: str) -> list[DataFrame]:
    """Return materialized ``totals`` and each track's style assignment, computed concurrently.

    Model fitting runs small jobs, which leave enough cores free to materialize ``totals``.
    """
    spark = totals.sparkSession
    return run_concurrently(
        spark,
        [
            lambda: materialize(totals, "totals"),
            lambda: _styled_tracks(spark, data_dir),
        ],
    )
