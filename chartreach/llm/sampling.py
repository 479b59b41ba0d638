"""Deterministic, size-bounded sampling for model fitting."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftrightunsigned, xxhash64


def take_bounded_sample(
    df: DataFrame, max_rows: int, population_size: Column | int
) -> pa.Table:
    """Sample up to ``max_rows`` distinct rows by row hash, so the result is independent of partitioning.

    ``population_size`` is the total row count. For an approximately class-balanced sample, pass a column with each
    row's class size times the number of classes. Rows are prefiltered so that only likely candidates are shuffled.
    """
    normalized_hash = shiftrightunsigned(xxhash64(*df.columns), 11) / 2.0**53
    expected_rank = normalized_hash * population_size
    candidates_df = df.where(expected_rank < 2 * max_rows + 100).distinct()
    return candidates_df.orderBy(expected_rank, *df.columns).limit(max_rows).toArrow()
