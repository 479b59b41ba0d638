"""Daily time series aggregation, partitioned for downstream window functions."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, dayofmonth, expr, posexplode, trunc

from chartreach.functions.sql import identifier


def aggregate_daily(
    df: DataFrame,
    series_keys: Sequence[str],
    value_col: str,
    agg_func: Literal["min", "max", "sum"],
) -> DataFrame:
    """Aggregate a non-null value per series and ``day``, and partition the result by series.

    Most days have a single row, so a plain aggregate followed by a window would shuffle all rows twice,
    while a window alone would receive every duplicate row of a series. Instead, each month is packed into
    one row with an array element per day, and exploded after the shuffle.
    """
    daily_aggs_sql = ", ".join(
        f"{agg_func}(if(_slot = {day}, {identifier(value_col)}, NULL))"
        for day in range(1, 32)
    )
    with_date_parts = df.withColumns(
        {"_month": trunc("day", "month"), "_slot": dayofmonth("day")}
    )
    monthly = (
        with_date_parts.groupBy(*series_keys, "_month")
        .agg(expr(f"array({daily_aggs_sql}) AS _slots"))
        .repartition(*series_keys)
    )
    daily = monthly.select(
        *series_keys, "_month", posexplode("_slots").alias("_offset", value_col)
    )
    return daily.where(col(value_col).isNotNull()).select(
        *series_keys, date_add("_month", "_offset").alias("day"), value_col
    )
