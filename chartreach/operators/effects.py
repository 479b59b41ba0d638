"""Two-way fixed effects models on a tall, sparse matrix, such as tracks by regions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count

from chartreach.operators.cooccurrence import PRESENT, cross_products
from chartreach.operators.joins import join_lookup


def additive_residuals(
    cells: DataFrame, row_key: str, column_key: str, value_col: str
) -> DataFrame:
    """Add the ``residual`` from a least-squares fit of ``value_col`` as a row effect plus a column effect.

    Missing cells are not treated as zeros. Demeaning each row eliminates the row effects exactly and leaves one
    equation per column, so no iteration is needed. The effects are identified only up to a constant per connected
    set of columns, which does not affect the residuals. ``cells`` is read twice, so pass a materialized table.
    """
    row_window = Window.partitionBy(row_key)
    demeaned = cells.withColumns(
        {
            "_centred": col(value_col) - avg(value_col).over(row_window),
            "_share": 1 / count("*").over(row_window),
        }
    )
    equations = cross_products(
        demeaned,
        row_key,
        column_key,
        {"coupling": ("_share", PRESENT), "total": ("_centred", PRESENT)},
    )
    schema = f"label {cells.schema[column_key].dataType.simpleString()}, effect double"
    effects = (
        equations.groupBy().applyInPandas(_solve, schema).toDF(column_key, "_effect")
    )

    adjusted = col(value_col) - col("_effect")
    joined = join_lookup(cells, effects, [column_key], spread_by=[row_key])
    return joined.select(
        *cells.columns, (adjusted - avg(adjusted).over(row_window)).alias("residual")
    )


def _solve(equations: pd.DataFrame) -> pd.DataFrame:
    coupling = equations.pivot(index="a", columns="b", values="coupling").fillna(0.0)
    diagonal = (
        equations[equations["a"] == equations["b"]].set_index("a").loc[coupling.index]
    )
    normal_matrix = np.diag(diagonal["shared"].to_numpy()) - coupling.to_numpy()
    effects, *_ = np.linalg.lstsq(
        normal_matrix, diagonal["total"].to_numpy(), rcond=1e-12
    )
    return pd.DataFrame({"label": coupling.index, "effect": effects})
