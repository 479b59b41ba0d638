"""Summary tables for the study's figures, built from its stored results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, get, lit, try_divide, when

from chartreach.functions.statistics import round_for_ranking
from chartreach.functions.text import truncate_label
from chartreach.operators.ranking import top_k
from chartreach.schemas import PROFILE_VALUES, STREAM_PREDICTORS

# Display names of the style clusters, indexed by cluster number. They are fixed labels, not derived from the data.
STYLE_NAMES = ("Dance/Upbeat", "Ballad/Calm", "Pop/Mid", "R&B/Groove")


def longevity_leaders(longevity: DataFrame, regions: int = 20) -> DataFrame:
    """Return the regions with the longest mean chart span for the cohort."""
    return top_k(longevity.dropna(), [desc("avg_chart_days"), "region"], regions)


def normalized_profile(profile: DataFrame, regions: int = 20) -> DataFrame:
    """Return the audio profiles of the top regions by row count, min-max scaled across those regions."""

    def min_max_scale(name: str) -> Column:
        min_value = _over_global_window(F.min(name))
        max_value = _over_global_window(F.max(name))
        return when(
            round_for_ranking(max_value - min_value) > 0,
            (col(name) - min_value) / (max_value - min_value),
        )

    measures = (
        min_max_scale(STREAM_PREDICTORS[name]).alias(name) for name in PROFILE_VALUES
    )
    return _get_top_regions(profile, regions).select("position", "region", *measures)


def correlation_matrix(correlations: DataFrame, regions: int = 20) -> DataFrame:
    """Return the correlations of the top regions by row count, among regions where all four are defined."""
    measures = (
        col(f"corr_{short_name}").alias(name)
        for name, short_name in STREAM_PREDICTORS.items()
    )
    return _get_top_regions(correlations, regions).select(
        "position", "region", *measures
    )


def concentration_extremes(concentration: DataFrame, tracks: int = 15) -> DataFrame:
    """Return the tracks with the highest and lowest stream concentration. With few tracks, the two sets overlap."""
    complete_rows = concentration.dropna()
    cv = round_for_ranking("cv")
    most_concentrated, least_concentrated = (
        top_k(complete_rows, [sort_order, "track_id", "title"], tracks).withColumn(
            "type", lit(category)
        )
        for category, sort_order in (("concentrated", cv.desc()), ("even", cv.asc()))
    )
    labels = truncate_label("title", 30).alias("label"), truncate_label(
        "title", 25
    ).alias("short_label")
    return most_concentrated.unionByName(least_concentrated).select(
        "type", "position", "track_id", "title", *labels, "cv"
    )


def cluster_profile(
    summary: DataFrame, names: Sequence[str] = STYLE_NAMES
) -> DataFrame:
    """Return each style cluster's display name and profile, with tempo scaled by the highest cluster mean."""
    return summary.dropna().select(
        "cluster",
        get(lit(list(names)), col("cluster")).alias("style_name"),
        col("avg_danceability").alias("danceability"),
        col("avg_energy").alias("energy"),
        try_divide("avg_tempo", _over_global_window(F.max("avg_tempo"))).alias("tempo"),
        col("avg_valence").alias("valence"),
        "track_count",
    )


def _get_top_regions(region_stats: DataFrame, top_n: int) -> DataFrame:
    return top_k(region_stats.dropna(), [desc("cnt"), "region"], top_n)


def _over_global_window(aggregate: Column) -> Column:
    """Apply an aggregate over an unpartitioned window.

    This is safe because each report is either a top-k list or has one row per cluster.
    """
    return aggregate.over(Window.partitionBy())
