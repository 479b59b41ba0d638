"""Write the catalogue's artist lists as tables that can be joined to results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chartreach.analyses.credits import (
    explode_artist_credits,
    build_artist_table,
    build_credit_table,
)
from chartreach.operators.joins import join_lookup
from chartreach.sources.filesystem import join_path
from chartreach.sources.scratch import materialize, compute_table_stats
from chartreach.sources.tables import scan_parquet, write_parquet


def store_artist_tables(features_df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``credits`` and ``artists`` under ``output_dir``, and return the stored credits joined to artists."""

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        write_parquet(df, join_path(output_dir, name))
        return scan_parquet(
            features_df.sparkSession, join_path(output_dir, name), df.schema
        )

    mentions_df = materialize(explode_artist_credits(features_df), "mentions")
    credits_df = write_and_reload(build_credit_table(mentions_df), "credits")
    artists_table = compute_table_stats(
        write_and_reload(build_artist_table(mentions_df, credits_df), "artists")
    )
    joined_df = join_lookup(
        credits_df, artists_table, ["artist_id"], spread_by=["track_id"]
    )
    return joined_df.select(*credits_df.columns, "artist_name", "artist_tracks")
