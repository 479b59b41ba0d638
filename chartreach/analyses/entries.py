"""Filter chart rows and parse their columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from chartreach.functions.parsing import (
    extract_track_id,
    parse_date,
    parse_rank,
    parse_streams,
)
from chartreach.operators.projection import compute_once
from chartreach.sources.monthly import MONTH
from chartreach.study import Study

# Columns used to spread a hot track's rows across partitions in a salted join.
SALT_COLUMNS = ("chart_date", "region")
# Composite key that matches a correction to a chart row.
CHART_KEY = ("day", "region", "chart", "track_id")

_COLUMN_PARSERS = {
    "track_id": extract_track_id,
    "day": parse_date,
    "rank": parse_rank,
    "streams": parse_streams,
}


def with_parsed_columns(charts: DataFrame, *columns: str) -> DataFrame:
    """Add any of ``track_id``, ``day``, ``rank`` and ``streams``, parsed from the raw string columns."""
    return compute_once(charts, **{name: _COLUMN_PARSERS[name]() for name in columns})


def cast_chart_columns(charts: DataFrame) -> DataFrame:
    """Cast ``chart_date`` to a date and ``streams`` to a number, and add ``track_id`` if it is missing."""
    with_track_id = (
        charts
        if "track_id" in charts.columns
        else with_parsed_columns(charts, "track_id")
    )
    return with_track_id.withColumns(
        {"chart_date": parse_date(), "streams": parse_streams()}
    )


def has_track_id() -> Column:
    return col("track_id") != ""


def has_chart_key() -> Column:
    return (
        col("day").isNotNull()
        & col("region").isNotNull()
        & col("chart").isNotNull()
        & has_track_id()
    )


def has_positive_streams() -> Column:
    return col("streams") > 0


def positive_streams() -> Column:
    """Return ``streams`` if positive, otherwise null."""
    return when(has_positive_streams(), col("streams"))


def filter_year(charts: DataFrame, study: Study) -> DataFrame:
    """Keep rows whose date string starts with the study year, pruning partitions if the input is partitioned by month."""
    rows = charts.where(study.in_year())
    return (
        rows.where(study.in_year(MONTH)).drop(MONTH)
        if MONTH in charts.columns
        else rows
    )


def filter_origin(charts: DataFrame, study: Study) -> DataFrame:
    """Keep rows from the origin market in the study year, which determine cohort membership."""
    return filter_year(charts, study).where(study.in_origin())


def filter_dated_rows(charts: DataFrame, *extra_cols: str) -> DataFrame:
    """Keep rows with a region and a valid ``day``, also parsing any ``extra_cols``."""
    rows = with_parsed_columns(
        charts.where(col("region").isNotNull()), "day", *extra_cols
    )
    return rows.where(col("day").isNotNull())


def chart_entries(charts: DataFrame, *extra_cols: str) -> DataFrame:
    """Return rows with a region, a valid ``day`` and a ``track_id``, also parsing any ``extra_cols``."""
    return filter_dated_rows(charts, "track_id", *extra_cols).where(has_track_id())


def get_first_entry_dates(charts: DataFrame) -> DataFrame:
    """Return the earliest chart date per track and region as ``first_day``."""
    return (
        chart_entries(charts)
        .groupBy("track_id", "region")
        .agg(F.min("day").alias("first_day"))
    )


def count_distinct_tracks() -> Column:
    """Return an aggregate that counts distinct tracks, excluding rows without a track id."""
    return count_distinct(when(has_track_id(), col("track_id")))
