"""Readers and writers for input tables and plain Parquet directories."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from chartreach.schemas import JOINED, TABLES
from chartreach.sources.delimited import write_csv
from chartreach.sources.filesystem import InputError, exists, join_path, require_input
from chartreach.sources.partitioned import parquet_writer

PARQUET_SUFFIX = ".parquet"


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, name + PARQUET_SUFFIX)


def is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(PARQUET_SUFFIX)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return scan_parquet(spark, table_path(data_dir, name), TABLES[name])


def require_columns(df: DataFrame, columns: Sequence[str], source: str) -> DataFrame:
    """Select ``columns``, or raise ``InputError`` listing those missing from ``source``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise InputError(f"{source} lacks the declared columns: {', '.join(missing)}")
    return df.select(*columns)


def scan_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet file or directory. Passing ``schema`` avoids a schema inference job."""
    require_input(spark, path)
    return spark.read.load(path, "parquet", schema)


def scan_joined(spark: SparkSession, path: str) -> DataFrame:
    return scan_parquet(spark, path, JOINED)


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_output(df: DataFrame, path: str) -> None:
    """Write to a new path: Parquet if it ends in ``.parquet``, otherwise quoted CSV with arrays as JSON."""
    if exists(df.sparkSession, path):
        raise InputError(f"The output {path} exists already")
    if is_parquet(path):
        write_parquet(df, path)
    else:
        array_columns = (
            field.name for field in df.schema if isinstance(field.dataType, ArrayType)
        )
        write_csv(df.withColumns({name: to_json(name) for name in array_columns}), path)


def write_by_verdict(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with Parquet partitioned by ``verdict`` in a single pass, then read it back."""
    parquet_writer(df, "verdict").mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_or_ddl: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a model's parameters, with size statistics available to the planner."""
    schema = (
        StructType.fromDDL(schema_or_ddl)
        if isinstance(schema_or_ddl, str)
        else schema_or_ddl
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        return spark.range(0).select(
            *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
