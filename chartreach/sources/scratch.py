"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Materialized tables survive executor loss, truncate the lineage of iterative jobs, and have actual sizes
rather than estimates. Each is written to a new folder that is deleted on application exit.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from chartreach.functions.sql import identifier
from chartreach.sources.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class MeasuredTable:
    """A scratch table with its row count and uncompressed data size."""

    rows: DataFrame
    count: int
    size_in_bytes: int

    def renamed(self, **new_names: str) -> MeasuredTable:
        return replace(self, rows=self.rows.withColumnsRenamed(new_names))

    def where(self, condition: Column | str) -> MeasuredTable:
        """Filter the rows, keeping the original statistics as upper bounds."""
        return replace(self, rows=self.rows.where(condition))


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to the temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder on storage that all executors share"
    )


def scratch_folder(spark: SparkSession, label: str) -> str:
    folder = TemporaryFolder(spark, shared_folder(spark), f"chartreach-{label}")
    if (scope := _scope.get()) is not None:
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created inside the block on exit. Long-running applications need this cleanup."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once."""
    spark = df.sparkSession
    folder = scratch_folder(spark, label)
    df.write.mode("append").parquet(folder, compression=compression)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_with_stats(df: DataFrame, label: str) -> MeasuredTable:
    """Materialize ``df`` and compute its row count and size in bytes."""
    # An Observation would avoid this extra job, but in Spark 4.1 it leaves the session unable to apply MLlib models.
    return compute_table_stats(materialize(df, label))


def compute_table_stats(stored_df: DataFrame) -> MeasuredTable:
    """Compute the row count and size in bytes of a DataFrame read directly from a stored table."""
    row_size_expr = " + ".join(["8L", *map(_value_bytes, stored_df.schema)])
    ((row_count, size_in_bytes),) = stored_df.selectExpr(
        "count(*)", f"sum({row_size_expr})"
    ).collect()
    return MeasuredTable(stored_df, row_count, size_in_bytes or 0)


def _value_bytes(field: StructField) -> str:
    name = identifier(field.name)
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"coalesce(8L + octet_length({name}), 8L)"
    if isinstance(field.dataType, AtomicType):
        return "8L"
    # Estimate nested values from their string form, in which each element takes at least two characters.
    return f"coalesce(8L + 4L * octet_length(string({name})), 8L)"
