"""Linear models fitted from a small matrix of sufficient statistics aggregated in Spark."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    greatest,
    lit,
    struct,
    try_divide,
    when,
)

from chartreach.functions import sql
from chartreach.functions.statistics import clamp
from chartreach.operators.moments import covariance_name
from chartreach.sources.tables import small_table

# A predictor is treated as collinear if other predictors leave less than this fraction of its variance unexplained.
SINGULARITY_THRESHOLD = 1e-11
# Errors below this fraction of the mean absolute error get equal weight, so zero residuals don't dominate the fit.
MIN_ERROR_FRACTION = 0.25


def covariances(df: DataFrame, columns: Sequence[str]) -> tuple[int, list[float]]:
    """Return the row count and the upper triangle of the covariance matrix of a few non-null columns.

    Groups by column pair and uses a single aggregate, since one aggregate per pair is too wide for
    codegen. The variance of a constant column is exactly 0.
    """
    pairs = combinations_with_replacement(map(sql.identifier, columns), 2)
    structs = ", ".join(
        f"struct({index} AS pair, {x} AS x, {y} AS y)"
        for index, (x, y) in enumerate(pairs)
    )
    covariance = expr(sql.covariance("x", "y"))
    stats = sorted(
        df.selectExpr(f"inline(array({structs}))")
        .groupBy("pair")
        .agg(count("*"), covariance)
        .collect()
    )
    return (stats[0][1] if stats else 0), [value for _, _, value in stats]


def least_squares(
    moments_df: DataFrame, predictors: Sequence[str], target: str
) -> DataFrame:
    """Add an ordinary least squares ``fit`` column to the output of ``pool_moments``.

    ``fit`` is a struct of ``intercept``, a coefficient named after each predictor, and ``r_squared``. It is null
    if the solution is not unique or the target is constant. Each Gauss-Jordan elimination step is one projection.
    """
    columns = [*predictors, target]

    def cell_name(x: str, y: str) -> str:
        return f"_cell_{columns.index(x)}_{columns.index(y)}"

    def covariance(x: str, y: str) -> Column:
        return col(covariance_name(*sorted((x, y), key=columns.index)))

    matrix_df = moments_df.withColumns(
        {cell_name(x, y): covariance(x, y) for x in columns for y in columns}
    )
    for step, pivot in enumerate(predictors, start=1):
        pivot_row = {
            y: f"try_divide({cell_name(pivot, y)}, {cell_name(pivot, pivot)})"
            for y in columns[step:]
        }
        updated_cells = {
            cell_name(x, y): expr(
                value
                if x == pivot
                else f"{cell_name(x, y)} - {cell_name(x, pivot)} * {value}"
            )
            for x in columns
            for y, value in pivot_row.items()
        }
        matrix_df = matrix_df.withColumns(updated_cells)

    # The diagonal now holds each column's residual variance after regressing on the preceding columns.
    unexplained = {
        name: try_divide(cell_name(name, name), covariance(name, name))
        for name in columns
    }
    is_solvable = reduce(
        and_,
        (unexplained[name] > SINGULARITY_THRESHOLD for name in predictors),
        covariance(target, target) > 0,
    )
    coefficients = {name: col(cell_name(name, target)) for name in predictors}
    fit = struct(
        (
            col(target) - sum(col(name) * value for name, value in coefficients.items())
        ).alias("intercept"),
        *(value.alias(name) for name, value in coefficients.items()),
        clamp(1 - unexplained[target], 0.0, 1.0).alias("r_squared"),
    )
    return matrix_df.select(*moments_df.columns, when(is_solvable, fit).alias("fit"))


def principal_components(
    df: DataFrame, columns: Sequence[str], num_components: int, min_rows: int
) -> DataFrame:
    """Return the leading eigenvectors of the correlation matrix, one row per ``component`` and ``feature``.

    Each eigenvector's sign makes its largest-magnitude ``loading`` positive. ``explained_share`` is its explained
    variance ratio. The result is empty if the input has fewer than ``min_rows`` rows or every column is constant.
    """
    schema = "component int, feature string, loading double, explained_share double"
    row_count, upper_triangle = covariances(df, columns)
    if row_count < min_rows:
        return small_table(df.sparkSession, [], schema)
    correlations, stddevs = _correlations(upper_triangle, len(columns))
    if not stddevs.any():
        return small_table(df.sparkSession, [], schema)

    eigenvalues, eigenvectors = np.linalg.eigh(correlations)
    rows = []
    for component in range(1, num_components + 1):
        eigenvector = eigenvectors[:, -component]
        loadings = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
        explained_share = max(
            0.0, float(eigenvalues[-component] / np.trace(correlations))
        )
        rows += [
            (component, name, loading, explained_share)
            for name, loading in zip(columns, loadings.tolist())
        ]
    return small_table(df.sparkSession, rows, schema)


def least_absolute_deviations(
    df: DataFrame,
    predictors: Sequence[str],
    target: str,
    initial_coefficients: Sequence[float],
    iterations: int = 3,
) -> list[float]:
    """Refine ``initial_coefficients`` of a no-intercept model to reduce the sum of absolute errors.

    Uses iteratively reweighted least squares (IRLS): each row is weighted by the inverse of its current error,
    so outliers don't dominate. ``df`` is scanned once per iteration, so pass a materialized DataFrame.
    """
    coefficients = list(initial_coefficients)
    initial_mae = df.agg(
        avg(F.abs(col(target) - linear_combination(predictors, initial_coefficients)))
    ).first()[0]
    if not initial_mae:
        return coefficients
    weighted_predictors = (col(x) * col("_weight") for x in predictors)
    weighted_sums = [
        array(*(F.sum(x * col(y)) for y in (*predictors, target)))
        for x in weighted_predictors
    ]
    for _ in range(iterations):
        abs_error = F.abs(col(target) - linear_combination(predictors, coefficients))
        weight = 1 / greatest(abs_error, lit(MIN_ERROR_FRACTION * initial_mae))
        normal_equations = np.array(
            df.withColumn("_weight", weight).agg(*weighted_sums).first()
        )
        gram = normal_equations[:, :-1]
        rhs = normal_equations[:, -1]
        coefficients = (
            coefficients + np.linalg.lstsq(gram, rhs - gram @ coefficients)[0]
        ).tolist()
    return coefficients


def linear_combination(columns: Sequence[str], coefficients: Sequence[float]) -> Column:
    return sum(
        col(name) * float(coefficient)
        for name, coefficient in zip(columns, coefficients, strict=True)
    )


def _correlations(
    upper_triangle: Sequence[float], num_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the correlation matrix, with zeros for constant columns, and each column's standard deviation."""
    upper = np.zeros((num_columns, num_columns))
    upper[np.triu_indices(num_columns)] = upper_triangle
    stddevs = np.sqrt(np.diag(upper))
    scales = np.divide(1.0, stddevs, out=np.zeros(num_columns), where=stddevs > 0)
    return (upper + np.triu(upper, 1).T) * np.outer(scales, scales), stddevs
