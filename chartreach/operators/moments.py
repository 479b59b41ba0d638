"""Group means and covariances, pooled from partial aggregates.

Spark's covariance aggregates don't support weights, and naive sums of products suffer catastrophic cancellation
on large values with low variance. With weights w and the weighted mean m of x, the terms w (x - m) sum to 0.
The weighted covariance of x and y is therefore (cov(w x, y) - m cov(w, y)) / mean(w), where the built-in
aggregate centres y incrementally. The variance of a constant column is exactly 0.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartreach.functions import sql
from chartreach.functions.sql import identifier


def covariance_name(x: str, y: str) -> str:
    """Return the column name for the population covariance of ``x`` and ``y`` (the variance if they are the same)."""
    return f"cov_{x}_{y}"


def moments(pairs: Sequence[tuple[str, str]]) -> dict[str, Column]:
    """Return column mean and pair covariance aggregates, keyed by the names that ``pool_moments`` expects."""
    means = {name: sql.mean(identifier(name)) for pair in pairs for name in pair}
    covariances = {
        covariance_name(x, y): sql.covariance(identifier(x), identifier(y))
        for x, y in pairs
    }
    return {name: F.expr(expr) for name, expr in {**means, **covariances}.items()}


def pool_moments(
    df: DataFrame,
    keys: Sequence[str],
    weight_col: str,
    pairs: Sequence[tuple[str, str]],
    extra_aggs: Mapping[str, Column],
) -> DataFrame:
    """Compute each group's total weight, paired column means, pair covariances and ``extra_aggs``.

    Each input row is a partial aggregate with the means of ``weight_col`` rows. Missing covariances default to 0.
    This is a single hash aggregate, so the input is scanned once and no task receives all rows of a large group.
    """
    quoted_weight = identifier(weight_col)
    weight = f"if({quoted_weight} > 0, double({quoted_weight}), NULL)"
    values = {
        name: f"if({quoted_weight} > 0, double({identifier(name)}), NULL)"
        for pair in pairs
        for name in pair
    }

    def build_covariance_expr(x: str, y: str) -> str:
        name = covariance_name(x, y)
        mean = sql.weighted_mean(values[x], weight)
        within = f"coalesce({identifier(name)}, 0D)" if name in df.columns else "0D"
        centred = f"covar_pop({weight} * {values[x]}, {values[y]}) - {mean} * covar_pop({weight}, {values[y]})"
        between = f"if({sql.is_non_constant(values[x])} AND {sql.is_non_constant(values[y])}, ({centred}) / avg({weight}), 0D)"
        between = f"greatest({between}, 0D)" if x == y else between
        return f"sum({weight} * {within}) / sum({weight}) + {between} AS {identifier(name)}"

    agg_exprs = [
        f"sum({quoted_weight}) AS {quoted_weight}",
        *(
            f"{sql.weighted_mean(value, weight)} AS {identifier(name)}"
            for name, value in values.items()
        ),
        *(build_covariance_expr(x, y) for x, y in pairs),
    ]
    return df.groupBy(*keys).agg(
        *map(F.expr, agg_exprs), *(agg.alias(name) for name, agg in extra_aggs.items())
    )


def pooled_correlation(x: str, y: str) -> Column:
    """Return Pearson's r from the output of ``pool_moments``, or null if either column is constant."""
    cov_xy, var_x, var_y = (
        identifier(covariance_name(*pair)) for pair in ((x, y), (x, x), (y, y))
    )
    r = f"{cov_xy} / sqrt({var_x}) / sqrt({var_y})"
    return F.expr(
        f"if({var_x} > 0 AND {var_y} > 0 AND NOT isnan({r}), least(greatest({r}, -1D), 1D), NULL)"
    )
