"""Fit the style model on the stored joined table and publish its results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartreach.analyses.audio import get_audio_features_per_track
from chartreach.analyses.styles import (
    assign_styles,
    cluster_region_streams,
    cluster_summary,
    fit_styles,
)
from chartreach.parallelism import run_concurrently
from chartreach.plans.layout import StudyFolder
from chartreach.sources.delimited import write_csv
from chartreach.sources.scratch import materialize
from chartreach.sources.tables import scan_joined


def publish_styles(spark: SparkSession, folder: StudyFolder) -> DataFrame:
    """Write the model, the cluster summary and the streams by cluster and region. Return each track's style."""
    joined_df = scan_joined(spark, folder.joined)
    tracks_df = materialize(get_audio_features_per_track(joined_df), "tracks")
    model = fit_styles(tracks_df)
    assignments_df = assign_styles(model, tracks_df)
    write_actions = [
        lambda: model.save(spark, folder.style_model),
        lambda: write_csv(
            cluster_summary(assignments_df), folder.result("cluster_summary")
        ),
        lambda: write_csv(
            cluster_region_streams(joined_df, assignments_df),
            folder.result("cluster_region_streams"),
        ),
    ]
    run_concurrently(spark, write_actions)
    return assignments_df
