"""Analyses that link track ids through artist credits and song matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    posexplode,
    size,
    struct,
    try_divide,
    when,
)

from chartreach.analyses.audio import is_complete
from chartreach.analyses.entries import has_track_id, with_parsed_columns
from chartreach.functions.parsing import (
    extract_credited_artist_ids,
    extract_artist_ids,
    extract_artist_names,
)
from chartreach.functions.statistics import sum_where
from chartreach.functions.text import is_global_region, normalize_text, row_fingerprint
from chartreach.operators.graphs import (
    connected_components,
    group_memberships,
    nearest_sources,
    neighbour_counts,
)
from chartreach.operators.joins import join_with_fixed_salt, join_lookup
from chartreach.operators.projection import compute_once
from chartreach.parallelism import run_concurrently
from chartreach.sources.scratch import materialize
from chartreach.study import DEFAULT_STUDY, Study


def compute_artist_reach(
    presence: DataFrame, features: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each credited artist's country count and share of streams outside the origin market."""
    tracks = (
        presence.where(~is_global_region())
        .groupBy("track_id")
        .agg(
            collect_list("region").alias("regions"),
            F.sum("streams").alias("streams"),
            sum_where(~study.in_origin(), "streams").alias("abroad"),
        )
    )
    credits = features.select(
        col("id").alias("track_id"), explode(extract_artist_ids()).alias("artist_id")
    )
    reach = join_with_fixed_salt(
        credits.distinct(), tracks, ["track_id"], ["artist_id"]
    )
    reach = reach.select("*", posexplode("regions").alias("place", "region"))
    is_first_region = col("place") == 0
    return reach.groupBy("artist_id").agg(
        count_if(is_first_region).alias("track_count"),
        count_distinct("region").alias("region_count"),
        sum_where(is_first_region, "streams").alias("total_streams"),
        try_divide(
            sum_where(is_first_region, "abroad"), sum_where(is_first_region, "streams")
        ).alias("abroad_share"),
    )


def artist_collaboration_hops(features: DataFrame, cohort_keys: DataFrame) -> DataFrame:
    """Compute each catalogue artist's distance to the nearest cohort artist in the graph of shared credits."""
    artist_lists = features.select(
        col("id").alias("track_id"), extract_artist_ids().alias("artists")
    )
    credits = materialize(artist_lists.distinct(), "credits")
    artist_node = explode("artists").alias("node")
    memberships = group_memberships(credits, "artists")
    sources = join_with_fixed_salt(
        credits, cohort_keys, ["track_id"], ["artists"], "left_semi"
    ).select(artist_node)

    def count_collaborators() -> DataFrame:
        artists = credits.select(artist_node).distinct()
        return materialize(
            artists.join(neighbour_counts(memberships), "node", "left").fillna(0),
            "artists",
        )

    jobs = [count_collaborators, lambda: nearest_sources(memberships, sources)]
    artists, distances = run_concurrently(features.sparkSession, jobs)
    return artists.join(distances, "node", "left").select(
        col("node").alias("artist_id"),
        "hops",
        col("source").alias("nearest_source"),
        col("neighbours").alias("collaborators"),
    )


def song_version_groups(charts: DataFrame) -> DataFrame:
    """Group track ids into songs using connected components over a shared title and artist.

    Each track is linked only to the minimum track id for its match key, which avoids generating all pairs.
    """
    variants = with_parsed_columns(
        charts.select("url", "title", "artist").distinct(), "track_id"
    ).where(has_track_id())
    match_keys = ["title", "artist"]
    releases = variants.select(
        "track_id", *(normalize_text(name).alias(name) for name in match_keys)
    )
    releases = materialize(releases, "releases")

    valid_releases = releases.where((col("title") != "") & (col("artist") != ""))
    shared_keys = valid_releases.groupBy(*match_keys).agg(
        F.min("track_id").alias("a"), F.max("track_id").alias("last")
    )
    shared_keys = shared_keys.where(col("a") < col("last")).drop("last")
    edges = join_with_fixed_salt(
        valid_releases, shared_keys, match_keys, ["track_id"]
    ).select("a", col("track_id").alias("b"))

    songs = connected_components(edges).withColumnRenamed("node", "track_id")
    tracks = releases.select("track_id").distinct()
    return tracks.join(songs, "track_id", "left").select(
        "track_id",
        coalesce("component", "track_id").alias("song_id"),
        coalesce("size", lit(1)).alias("version_count"),
    )


def explode_artist_credits(features: DataFrame) -> DataFrame:
    """Explode each catalogue row into one row per artist id, with its 1-based ``position`` and ``artist_name``.

    ``artist_name`` is null when the row's name and id arrays differ in length.
    """
    rows_with_id = features.where(col("id").isNotNull())
    artist_lists = compute_once(
        rows_with_id, ids=extract_credited_artist_ids(), names=extract_artist_names()
    )
    names = when(size("names") == size("ids"), col("names")).otherwise(array())
    exploded = artist_lists.withColumn("names", names).select(
        "id", posexplode(arrays_zip("ids", "names"))
    )
    raw_credits = exploded.selectExpr("id", "col.ids", "pos + 1", "col.names")
    return raw_credits.toDF("track_id", "artist_id", "position", "artist_name")


def build_credit_table(raw_credits: DataFrame) -> DataFrame:
    """Deduplicate credits to one row per track and artist, keeping the minimum ``position``."""
    return raw_credits.groupBy("track_id", "artist_id").agg(
        F.min("position").alias("position")
    )


def build_artist_table(raw_credits: DataFrame, credits: DataFrame) -> DataFrame:
    """Return each artist's ``artist_tracks`` count and most frequent name, breaking ties lexicographically."""
    name_counts = (
        raw_credits.where(col("artist_name").isNotNull())
        .groupBy("artist_id", "artist_name")
        .count()
    )
    names = name_counts.groupBy("artist_id").agg(
        expr("min_by(artist_name, struct(-count, artist_name)) AS artist_name")
    )
    return (
        credits.groupBy("artist_id")
        .agg(count("*").alias("artist_tracks"))
        .join(names, "artist_id", "left")
    )


def match_lost_tracks(
    charts: DataFrame, features: DataFrame, min_similarity: float = 0.5
) -> DataFrame:
    """Match each charted track without audio features to the most similar catalogue title by the same artists.

    ``similarity`` is 1 - (edit distance / longer title length), ignoring case and surrounding spaces.
    ``candidates`` counts the tracks scoring at least ``min_similarity``. Ties go to the smallest id.
    Tracks with identical name variants are deduplicated on both sides before comparison. A prolific artist's
    titles are spread across tasks to limit skew, and pairs are pruned by length before scoring.
    """
    complete = features.where(is_complete()).withColumn(
        "artist", array_join(extract_artist_names(), ", ")
    )
    catalogue = complete.select(
        "id", *(normalize_text(name).alias(name) for name in ("name", "artist"))
    )
    catalogue = materialize(catalogue.distinct(), "catalogue")

    variants = with_parsed_columns(
        charts.select("url", "title", "artist").distinct(), "track_id"
    ).where(has_track_id())
    charted = variants.select(
        "track_id", *(normalize_text(name).alias(name) for name in ("title", "artist"))
    )
    missing = materialize(
        charted.join(catalogue, col("track_id") == col("id"), "left_anti").distinct(),
        "lost",
    )

    valid_catalogue = catalogue.where("name != '' AND artist != ''")
    valid_missing = missing.where("title != '' AND artist != ''")
    catalogue_titles = materialize(
        _deduplicate_by_name_variants(valid_catalogue, "id", "name").drop(
            "spelling_set"
        ),
        "names",
    )
    missing_titles = _deduplicate_by_name_variants(
        valid_missing, "track_id", "title"
    ).select("spelling_set", "title", "artist")
    lengths = (length("title"), length("name"))
    max_length = greatest(*lengths)
    pairs = join_lookup(
        catalogue_titles, missing_titles, ["artist"], spread_by=["id"]
    ).where(least(*lengths) >= min_similarity * max_length)
    scored = compute_once(
        pairs, similarity=1 - levenshtein("title", "name") / max_length
    )
    matches = scored.where(col("similarity") >= min_similarity).groupBy(
        "spelling_set", "id", "alike"
    )
    by_variant_set = matches.agg(F.max("similarity").alias("similarity")).groupBy(
        "spelling_set"
    )
    best_matches = by_variant_set.agg(
        F.sum("alike").alias("candidates"),
        expr("min_by(id, struct(-similarity, id)) AS matched_id"),
        F.max("similarity").alias("similarity"),
    )
    matched = join_with_fixed_salt(
        _hash_name_variants(valid_missing, "track_id", "title"),
        best_matches,
        ["spelling_set"],
        ["track_id"],
    )
    tracks = missing.select("track_id").distinct()
    return tracks.join(matched.drop("spelling_set"), "track_id", "left").fillna(
        {"candidates": 0}
    )


def _hash_name_variants(
    variants: DataFrame, track_col: str, title_col: str
) -> DataFrame:
    """Compute each track's ``spelling_set``, a 128-bit hash of all its distinct (title, artist) pairs."""
    hashed = variants.select(
        track_col, row_fingerprint([title_col, "artist"]).alias("hash")
    )
    hash_parts = (bit_xor(f"hash.{part}").alias(part) for part in ("high", "low"))
    return hashed.groupBy(track_col).agg(struct(*hash_parts).alias("spelling_set"))


def _deduplicate_by_name_variants(
    variants: DataFrame, track_col: str, title_col: str
) -> DataFrame:
    """Keep the variants of the smallest track id per ``spelling_set``, with the group's track count as ``alike``."""
    by_variant_set = _hash_name_variants(variants, track_col, title_col).groupBy(
        "spelling_set"
    )
    canonical_tracks = by_variant_set.agg(
        F.min(track_col).alias(track_col), count("*").alias("alike")
    )
    return join_with_fixed_salt(
        variants, canonical_tracks, [track_col], [title_col, "artist"]
    )
