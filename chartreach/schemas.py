"""Input table schemas. Raw values remain strings until a job parses them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The columns of a chart export and of the track catalogue, in file order.
CHART_COLUMNS = (
    "title",
    "chart_rank",
    "chart_date",
    "artist",
    "url",
    "region",
    "chart",
    "trend",
    "streams",
)
FEATURE_COLUMNS = (
    "id",
    "name",
    "album",
    "album_id",
    "artists",
    "artist_ids",
    "track_number",
    "disc_number",
    "explicit",
    "danceability",
    "energy",
    "song_key",
    "loudness",
    "mode",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
    "duration_ms",
    "time_signature",
    "song_year",
    "release_date",
)

# Numeric audio features. The first five define a track's style and the first three a region's profile.
# The first four are correlated with streams, using the aliases in STREAM_PREDICTORS.
AUDIO_VALUES = (
    "danceability",
    "energy",
    "tempo",
    "valence",
    "acousticness",
    "loudness",
    "speechiness",
    "instrumentalness",
    "liveness",
)
STYLE_VALUES = AUDIO_VALUES[:5]
PROFILE_VALUES = AUDIO_VALUES[:3]
STREAM_PREDICTORS = {
    "danceability": "dance",
    "energy": "energy",
    "tempo": "tempo",
    "valence": "valence",
}

# Narrow projection of the joined table: the main chart columns plus the style features.
PLAY_COLUMNS = (
    "track_id",
    "title",
    "chart_date",
    "region",
    "chart",
    "streams",
    *STYLE_VALUES,
)


def text_schema(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def feed_schema(payload: StructType) -> StructType:
    """Build a feed message schema: an update ID and received timestamp, followed by all payload fields."""
    envelope = [
        StructField("update_id", LongType()),
        StructField("received_at", TimestampType()),
    ]
    return StructType([*envelope, *payload])


CHARTS = text_schema(CHART_COLUMNS)
FEATURES = text_schema(FEATURE_COLUMNS)

_JOINED_TYPES = {
    "chart_date": DateType(),
    "streams": LongType(),
    **dict.fromkeys(AUDIO_VALUES, DoubleType()),
}
JOINED_COLUMNS = ("track_id", *CHART_COLUMNS, *FEATURE_COLUMNS[1:])
JOINED = StructType(
    [
        StructField(name, _JOINED_TYPES.get(name, StringType()))
        for name in JOINED_COLUMNS
    ]
)

TABLES = {
    "charts": CHARTS,
    "charts_reexport": CHARTS,
    "features": FEATURES,
    "chart_updates": feed_schema(CHARTS),
    "feature_updates": feed_schema(FEATURES),
    "chart_files": StructType(
        [StructField("file_id", LongType()), *text_schema(["file_name", "body"])]
    ),
    "listed_urls": text_schema(["url"]),
}
