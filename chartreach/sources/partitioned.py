"""Write partitioned output directly from the scan tasks using concurrent file writers.

By default, each task first sorts its rows by the partition column, spilling them to disk without Parquet
compression. Here it keeps one writer open per partition value instead. A task that reaches the open writer
limit falls back to sorting its remaining rows.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import coalesce, col, desc, lit

from chartreach.functions.sql import identifier

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Each open Parquet writer buffers a row group, so these two limits bound the buffer memory per task.
OPEN_PARQUET_FILES = 26
ROW_GROUP_BYTES = 16 * 1024 * 1024
# Reserve two writers: opening the last one triggers the sort fallback, and one is for the catch-all partition.
VALUES_PER_SCAN = OPEN_PARQUET_FILES - 2
MAX_SCANS = 10
# Partitions with fewer rows than this are shuffled into one file to avoid writing a tiny file per task.
FEWEST_UNSHUFFLED = 10_000


def with_concurrent_writers(df: DataFrame, max_open_files: int) -> DataFrame:
    """Rebind ``df`` to a new session with concurrent output writers enabled.

    The setting is session-scoped, so a separate session leaves the caller's configuration unchanged.
    """
    spark = df.sparkSession
    view_name = f"chartreach_{uuid.uuid4().hex}"
    writer_session = spark.newSession()
    for setting, value in (
        spark.conf.getAll.items() - writer_session.conf.getAll.items()
    ):
        writer_session.conf.set(setting, value)
    writer_session.conf.set(OPEN_FILES_SETTING, max_open_files)
    df.createGlobalTempView(view_name)
    try:
        return writer_session.table(
            identifier(spark.conf.get("spark.sql.globalTempDatabase"), view_name)
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def partitioned_writer(
    df: DataFrame, partition_column: str, max_open_files: int
) -> DataFrameWriter:
    return with_concurrent_writers(df, max_open_files).write.partitionBy(
        partition_column
    )


def parquet_writer(df: DataFrame, partition_column: str) -> DataFrameWriter:
    return partitioned_writer(df, partition_column, OPEN_PARQUET_FILES).option(
        "parquet.block.size", ROW_GROUP_BYTES
    )


def limit_partitions_per_task(df: DataFrame, partition_expr: Column) -> DataFrame:
    """Redistribute rows for ``parquet_writer`` when the partition count exceeds its open writer limit.

    ``partition_expr`` is the string partition key. ``df`` must be deterministic, since it is scanned once
    per batch of frequent keys. Rows with any other key are shuffled.
    """
    keyed_df = df.withColumn("_value", coalesce(partition_expr, lit("")))
    key_col = col("_value")
    key_counts = (
        keyed_df.groupBy(key_col).count().where(col("count") >= FEWEST_UNSHUFFLED)
    )
    frequent_keys = sorted(
        key
        for key, _ in key_counts.orderBy(desc("count"), key_col).take(
            MAX_SCANS * VALUES_PER_SCAN
        )
    )
    key_batches = (
        frequent_keys[start : start + VALUES_PER_SCAN]
        for start in range(0, len(frequent_keys), VALUES_PER_SCAN)
    )
    remaining_df = keyed_df.where(~key_col.isin(frequent_keys)).hint(
        "rebalance", "_value"
    )
    return reduce(
        DataFrame.union,
        (keyed_df.where(key_col.isin(batch)) for batch in key_batches),
        remaining_df,
    ).drop("_value")
