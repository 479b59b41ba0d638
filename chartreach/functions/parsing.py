"""Parsers for raw string columns. Malformed input returns null and never fails the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, sort_array

from chartreach.functions import sql
from chartreach.functions.sql import identifier


def extract_track_id(column: str = "url") -> Column:
    """Extract the alphanumeric id after ``/track/``. Return '' if there is no match, or null for a null url."""
    return expr(sql.track_id(identifier(column)))


def extract_artist_ids(column: str = "artist_ids") -> Column:
    """Extract sorted, distinct artist ids from a list string such as ``['a1', 'b2']``."""
    return sort_array(extract_credited_artist_ids(column))


def extract_credited_artist_ids(column: str = "artist_ids") -> Column:
    """Extract distinct artist ids in order of first appearance."""
    return expr(sql.artist_ids(identifier(column)))


def extract_artist_names(column: str = "artists") -> Column:
    """Extract the names between matching single or double quotes, verbatim and in order."""
    return expr(sql.artist_names(identifier(column)))


def parse_date(column: str = "chart_date") -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format."""
    return expr(sql.date(identifier(column)))


def parse_loose_date(column: str = "chart_date") -> Column:
    """Parse a valid date, allowing slashes, missing leading zeros or a time, as in ``2021/3/5 08:00:00``."""
    return expr(sql.lenient_date(identifier(column)))


def parse_integer(column: str, data_type: str = "bigint") -> Column:
    """Parse an integer, truncating any fractional part because exports often write 123 as ``123.0``."""
    return expr(sql.integer(identifier(column), data_type))


def parse_streams(column: str = "streams") -> Column:
    return parse_integer(column, "bigint")


def parse_rank(column: str = "chart_rank") -> Column:
    return parse_integer(column, "int")


def parse_decimal(column: str) -> Column:
    """Parse a finite double, allowing surrounding spaces, a sign and an exponent."""
    return expr(sql.decimal(identifier(column)))
