"""Spark SQL expression builders for the library's parsers and aggregates.

Expressions are built as SQL strings because persistent views are stored as SQL and must work for users who have
not imported this library. ``parsing``, ``statistics`` and ``text`` expose the same expressions as columns.

Every cast of a raw string is guarded by a regex. Spark's casts accept more formats than these parsers do
("2021-3", "1d", "NaN"), and a failed cast incurs the cost of an exception per row.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

# String formats in the raw exports. Alnum matches ASCII letters and digits, and is faster than character ranges.
TRACK_ID_PATTERN = r"/track/(\p{Alnum}+)"
ARTIST_ID_PATTERN = r"'(\p{Alnum}+)'"
ARTIST_NAME_PATTERN = r"""(?s)(['"])(.*?)\1"""
DATE_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d\z"
LENIENT_DATE_PATTERN = (
    r"\A(?!0000)\d{4}([-/])\d\d?\1\d\d?(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
)
INTEGER_PATTERN = r"\A *[+-]?\d+(?:\.\d*)? *\z"
# For strings limited to these characters, a cast to double succeeds exactly for valid decimal numbers.
DECIMAL_PATTERN = r"\A[0123456789.eE +-]+\z"


def identifier(*parts: str) -> str:
    """Build a backtick-quoted, dot-separated identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def literal(text: str) -> str:
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n") + "'"
    )


def contains_text(expr: str, substring: str) -> str:
    return f"{expr} RLIKE {literal('(?iu)' + re.escape(substring))}"


def track_id(url: str) -> str:
    return f"regexp_extract({url}, {literal(TRACK_ID_PATTERN)}, 1)"


def artist_ids(expr: str) -> str:
    return (
        f"array_distinct(regexp_extract_all({expr}, {literal(ARTIST_ID_PATTERN)}, 1))"
    )


def artist_names(expr: str) -> str:
    return f"regexp_extract_all({expr}, {literal(ARTIST_NAME_PATTERN)}, 2)"


def date(expr: str) -> str:
    return _if_matching(expr, DATE_PATTERN, f"try_cast({expr} AS DATE)")


def lenient_date(expr: str) -> str:
    date_part = f"replace(substring_index({expr}, ' ', 1), '/', '-')"
    return _if_matching(expr, LENIENT_DATE_PATTERN, f"try_cast({date_part} AS DATE)")


def integer(expr: str, data_type: str) -> str:
    integer_part = f"substring_index({expr}, '.', 1)"
    return _if_matching(
        expr, INTEGER_PATTERN, f"try_cast({integer_part} AS {data_type})"
    )


def all_match_decimal_pattern(exprs: Sequence[str]) -> str:
    """Check that all strings are safe to cast. Matching their concatenation is far cheaper than matching each."""
    return f"concat({', '.join(exprs)}) RLIKE {literal(DECIMAL_PATTERN)}"


def is_finite(number: str) -> str:
    return f"abs({number}) < double('inf')"


def decimal(expr: str) -> str:
    number = f"try_cast({expr} AS DOUBLE)"
    return _if_matching(
        expr, DECIMAL_PATTERN, f"if({is_finite(number)}, {number}, NULL)"
    )


def is_non_constant(expr: str) -> str:
    return f"min({expr}) < max({expr})"


def mean(expr: str) -> str:
    return f"if({is_non_constant(expr)}, avg({expr}), double(min({expr})))"


def weighted_mean(expr: str, weight: str) -> str:
    return f"if({is_non_constant(expr)}, try_divide(sum({expr} * double({weight})), sum(double({weight}))), min({expr}))"


def dispersion(agg_func: str, expr: str) -> str:
    """Apply the named built-in variance or standard deviation aggregate, returning 0 unless the values differ."""
    return f"if({is_non_constant(expr)}, {agg_func}({expr}), 0D)"


def covariance(x: str, y: str) -> str:
    """Return the population covariance of non-null values, or 0 unless both inputs vary."""
    return (
        dispersion("var_pop", x)
        if x == y
        else f"if({is_non_constant(x)} AND {is_non_constant(y)}, covar_pop({x}, {y}), 0D)"
    )


def correlation(x: str, y: str) -> str:
    paired_x = f"if({y} IS NULL, NULL, {x})"
    paired_y = f"if({x} IS NULL, NULL, {y})"
    r = f"try_divide(covar_pop({x}, {y}), stddev_pop({paired_x}) * stddev_pop({paired_y}))"
    is_defined = f"{is_non_constant(paired_x)} AND {is_non_constant(paired_y)} AND {r} < double('inf')"
    return f"if({is_defined}, least(greatest({r}, -1D), 1D), NULL)"


def _if_matching(expr: str, pattern: str, result_expr: str) -> str:
    return f"CASE WHEN {expr} RLIKE {literal(pattern)} THEN {result_expr} END"
