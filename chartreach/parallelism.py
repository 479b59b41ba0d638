"""Helpers for running Spark actions concurrently and partitioning work across the available cores."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8
# Blocks with fewer items than this don't justify the overhead of a separate task.
MIN_ITEMS_PER_BLOCK = 250


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle.

    Results are returned in input order. The first failure is raised after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def block_count(
    spark: SparkSession, num_items: float, max_items_per_block: float
) -> int:
    """Return the number of blocks needed to respect the block size limit and use the available cores."""
    target_parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_items / MIN_ITEMS_PER_BLOCK),
    )
    return max(1, target_parallelism, math.ceil(num_items / max_items_per_block))


def has_too_few_splits(df: DataFrame) -> bool:
    """Return whether a DataFrame read directly from files has too few input splits to use half of the cores."""
    return (
        2 * df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition across all cores if there are too few input splits. Use before expensive per-row work."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if has_too_few_splits(df)
        else df
    )
