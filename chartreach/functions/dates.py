"""Date expressions that don't depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    col,
    date_add,
    date_from_unix_date,
    datediff,
    expr,
    floor,
    lit,
    sequence,
    substring,
    transform,
    trunc,
    unix_seconds,
)

from chartreach.functions.sql import identifier

SECONDS_PER_DAY = 24 * 60 * 60


def month_key(date_column: str) -> Column:
    """Return the ``yyyy-MM`` key of a date or a ``yyyy-MM-dd`` string."""
    return substring(col(date_column).cast("string"), 1, 7)


def week_start(date_column: str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date_column, "week")


def utc_date(timestamp_column: str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp_column) / SECONDS_PER_DAY).cast("int")
    )


def span_days(date_column: str) -> Column:
    """Return the number of days between a group's first and last dates, including gaps. A single date gives 0."""
    return datediff(F.max(date_column), F.min(date_column))


def encode_day_bitmask(date_column: str) -> Column:
    """Aggregate a group's dates into a day-of-month bitmask. All dates must fall in the same month."""
    return expr(f"bit_or(shiftleft(1L, dayofmonth({identifier(date_column)}) - 1))")


def decode_day_bitmask(month_column: str, bitmask_column: str) -> Column:
    """Decode an ``encode_day_bitmask`` result into an array of dates, given the first day of their month."""
    offsets = F.filter(
        sequence(lit(0), lit(30)), lambda offset: bit_get(bitmask_column, offset) == 1
    )
    return transform(offsets, lambda offset: date_add(month_column, offset))


def count_distinct_days_in_month(date_column: str) -> Column:
    """Count a group's distinct dates within one month, avoiding the extra shuffle of a distinct count."""
    return bit_count(encode_day_bitmask(date_column)).cast("long")
