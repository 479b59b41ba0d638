"""Top-k selection, and exact order statistics for groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, row_number, spark_partition_id

from chartreach.sources.scratch import materialize


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows in the given order, numbered from 1 in a leading ``position`` column.

    Each task keeps its local top ``k``, and only the global top ``k`` rows reach the window function.
    """
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    Spark applies the limit in each task before the shuffle, so a hot key shuffles at most ``k`` rows per task.
    """
    ranked_df = df.withColumn(
        position_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.where(col(position_col) <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return top_k_per_group(df, keys, order_by, 1, "_position").drop("_position")


def cumulative_counts(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``below``, the count of smaller values in the group, and ``total``, the count of the whole group.

    ``histogram_df`` has one row per non-null key and value, with a ``count``. A window over a whole group
    would run in one task. Instead, the rows are range partitioned, each range is summed independently, and
    only the per-range subtotals are combined for each group.
    """
    ranges_df = histogram_df.repartitionByRange(*keys, value_col).withColumn(
        "_range", spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both consumers below the same boundaries.
    ranges_df = materialize(ranges_df, "ranges")

    group_window = Window.partitionBy(*keys)
    offsets_df = ranges_df.groupBy(*keys, "_range").agg(
        F.sum("count").alias("_subtotal")
    )
    offsets_df = offsets_df.select(
        *keys,
        "_range",
        (
            F.sum("_subtotal").over(group_window.orderBy("_range")) - col("_subtotal")
        ).alias("_offset"),
        F.sum("_subtotal").over(group_window).alias("total"),
    )
    range_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ranges_df.withColumn(
            "_before", F.sum("count").over(range_window) - col("count")
        )
        .join(offsets_df, [*keys, "_range"])
        .select(
            *histogram_df.columns,
            (col("_offset") + col("_before")).alias("below"),
            "total",
        )
    )


def centred_rank() -> Column:
    """Return a value's mean rank minus its group's mean rank, from the output of ``cumulative_counts``."""
    return col("below") + (col("count") - col("total")) / 2


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's non-null ``count`` and exact ``median``, averaging the middle two for an even count."""
    histogram_df = (
        df.where(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    middle_values_df = cumulative_counts(histogram_df, keys, value_col).where(
        is_median_value()
    )
    return middle_values_df.groupBy(*keys).agg(
        F.max("total").alias("count"), avg(value_col).alias("median")
    )


def is_median_value() -> Column:
    """Return a predicate matching each group's one or two middle values in the output of ``cumulative_counts``."""
    below, total = col("below"), col("total")
    return (2 * below <= total) & (2 * (below + col("count")) >= total)
