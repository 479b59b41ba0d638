"""Aggregates that return exact results for constant groups, and null where a statistic is undefined.

Merging partial aggregates introduces floating-point error, so a constant column can have nonzero variance.
Constant columns are therefore detected by comparing their minimum and maximum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    java_method,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from chartreach.functions import sql
from chartreach.functions.sql import identifier

# Statistics that agree to this many decimals are a tie; further digits depend on the order of summation.
TIE_DECIMALS = 12


def varies(column: str) -> Column:
    return expr(sql.is_non_constant(identifier(column)))


def mean(column: str) -> Column:
    return expr(sql.mean(identifier(column)))


def weighted_mean(column: str, weight_column: str) -> Column:
    """Return the weighted mean. Expects non-null values and positive weights."""
    return expr(sql.weighted_mean(identifier(column), identifier(weight_column)))


def deviation(column: str) -> Column:
    """Return the sample standard deviation, or 0 if the group has fewer than two distinct values."""
    return expr(sql.dispersion("stddev_samp", identifier(column)))


def variance(column: str) -> Column:
    """Return the population variance, or 0 if the group has fewer than two distinct values."""
    return expr(sql.dispersion("var_pop", identifier(column)))


def sum_of_squares(column: str) -> Column:
    """Return the sum of squared deviations from the mean."""
    return variance(column) * count(column)


def sum_where(condition: Column, column: str) -> Column:
    """Sum the column over rows that match the condition, returning 0 if none match."""
    return zeroifnull(F.sum(when(condition, col(column))))


def correlation(x: str, y: str) -> Column:
    """Return Pearson's r over rows where both values are non-null, or null if either is constant in those rows.

    The built-in ``corr`` raises a division error for a constant column in ANSI mode.
    """
    return expr(sql.correlation(identifier(x), identifier(y)))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]`` to correct for rounding error. Nulls are preserved."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def round_for_ranking(value: Column | str) -> Column:
    """Round a statistic for use as a sort key, so that ties are deterministic across runs."""
    return F.round(value, TIE_DECIMALS)


def f_upper_tail(
    statistic: Column, numerator_dof: Column, denominator_dof: Column
) -> Column:
    """Return the probability that an F-distributed value exceeds ``statistic``.

    Uses the regularised incomplete beta function from Commons Math, which ships with Spark.
    """
    x = try_divide(denominator_dof, denominator_dof + numerator_dof * statistic)
    beta = java_method(
        lit("org.apache.commons.math3.special.Beta"),
        lit("regularizedBeta"),
        x,
        denominator_dof / 2.0,
        numerator_dof / 2.0,
    )
    return when(x.isNotNull(), beta.cast("double"))
