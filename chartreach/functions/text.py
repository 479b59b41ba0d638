"""Column expressions for matching, truncating and fingerprinting text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, lower, trim

from chartreach.functions import sql
from chartreach.functions.sql import identifier


def contains_text(column: str, substring: str) -> Column:
    """Check whether the column contains the literal ``substring``, ignoring case."""
    return expr(sql.contains_text(identifier(column), substring))


def is_global_region(column: str = "region") -> Column:
    """Check whether the region is the global chart, which double-counts the per-country streams."""
    return col(column).rlike(r"(?i)\A *global *\z")


def normalize_text(column: str) -> Column:
    """Lowercase the column and trim leading and trailing spaces."""
    return lower(trim(column))


def truncate_label(column: str, max_length: int, default: str = "Unknown") -> Column:
    """Return a display label of at most ``max_length`` code points, using ``default`` for nulls."""
    return F.substring(coalesce(column, lit(default)), 1, max_length)


def row_fingerprint(columns: Sequence[str]) -> Column:
    """Hash the columns into a 128-bit struct (``high``, ``low``) to avoid shuffling their full values.

    Spark's hash skips nulls, so a null indicator is also hashed for each column.
    """
    hash_args = ", ".join(
        f"{name} IS NULL, {name}" for name in map(identifier, columns)
    )
    return expr(
        f"struct(xxhash64(1, {hash_args}) AS high, xxhash64(2, {hash_args}) AS low)"
    )
