"""Parse, validate and deduplicate the catalogue's audio features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, struct

from chartreach.functions import sql
from chartreach.operators.projection import compute_once
from chartreach.schemas import AUDIO_VALUES


def has_all_audio_features() -> Column:
    """Return a predicate for raw rows whose nine audio features are all finite numbers."""
    all_finite = " AND ".join(
        sql.is_finite(f"try_cast({name} AS DOUBLE)") for name in AUDIO_VALUES
    )
    return expr(
        f"coalesce({sql.all_match_decimal_pattern(AUDIO_VALUES)} AND {all_finite}, false)"
    )


def is_complete() -> Column:
    """Return a predicate for raw rows with a non-null id and nine finite audio features."""
    return col("id").isNotNull() & has_all_audio_features()


def filter_complete_features(features: DataFrame) -> DataFrame:
    """Return complete rows with ``id`` renamed to ``track_id`` and audio features cast to double. Keeps duplicate ids."""
    candidates = features.where(
        f"id IS NOT NULL AND {sql.all_match_decimal_pattern(AUDIO_VALUES)}"
    )
    typed = compute_once(
        candidates,
        **{name: expr(f"try_cast({name} AS DOUBLE)") for name in AUDIO_VALUES},
    )
    return typed.where(
        " AND ".join(map(sql.is_finite, AUDIO_VALUES))
    ).withColumnRenamed("id", "track_id")


def deduplicate_audio_features(features: DataFrame) -> DataFrame:
    """Return one set of audio features for each catalogue track that has a complete row."""
    return get_audio_features_per_track(filter_complete_features(features))


def min_audio_features() -> Column:
    """Return an aggregate that selects the minimum audio feature struct, resolving duplicates deterministically."""
    return F.min(struct(*AUDIO_VALUES))


def get_audio_features_per_track(df: DataFrame) -> DataFrame:
    """Deduplicate rows with audio feature columns to one set of features per track."""
    return (
        df.groupBy("track_id")
        .agg(min_audio_features().alias("audio"))
        .select("track_id", "audio.*")
    )


def compute_catalogue_coverage(features: DataFrame) -> DataFrame:
    """Count the complete rows of each catalogue ``track_id`` as ``complete_copies``, which can be 0."""
    rows_with_id = features.where(col("id").isNotNull())
    return rows_with_id.groupBy(col("id").alias("track_id")).agg(
        count_if(has_all_audio_features()).alias("complete_copies")
    )
