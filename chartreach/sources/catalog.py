"""Register files and queries in the session catalog for SQL access.

Names are always qualified and the current database is never changed, since the session may be shared.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from chartreach.functions import records
from chartreach.functions.sql import identifier, literal
from chartreach.sources.delimited import CSV_OPTIONS
from chartreach.sources.deliveries import validate_file_sizes
from chartreach.sources.filesystem import InputError, qualify_path, require_input


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {identifier(database)} LOCATION {literal(qualify_path(spark, location))}"
    )


def register_external_csv_table(
    spark: SparkSession, table: str, path: str, columns: Sequence[str]
) -> None:
    """Register arbitrary CSV files in place as ``table``, with string columns. This is idempotent.

    Fields are mapped by position, headers are skipped, and line endings may be LF, CRLF or mixed. ``table`` is a
    view that parses the files of a backing table, ``<table>_files``, using only Spark SQL. Each file is read
    whole, so files larger than ``MAX_WHOLE_FILE_BYTES`` are rejected.
    """
    validate_file_sizes(spark, path)
    files_table = re.sub(r"(`?)\Z", r"_files\1", table, count=1)
    _register_table(
        spark, files_table, "(value STRING) USING text OPTIONS (wholetext = true)", path
    )
    records_expr = records.records(
        records.without_byte_order_mark("make_valid_utf8(value)")
    )
    column_exprs = (
        f"{records.field_at('fields', position)} AS {identifier(name)}"
        for position, name in enumerate(columns)
    )
    # The second generator ensures each record is split only once, however many fields are selected.
    query = f"""
        SELECT {", ".join(column_exprs)}
        FROM (SELECT posexplode({records_expr}) AS (number, record) FROM {files_table})
        LATERAL VIEW explode(array({records.fields("record")})) AS fields
        WHERE number > 0
    """
    create_view(spark, table, query)


def register_native_csv_table(
    spark: SparkSession,
    table: str,
    path: str,
    columns: Sequence[str],
    partition: str | None = None,
) -> None:
    """Like ``register_external_csv_table``, but use Spark's faster CSV reader for files written by this library."""
    columns_ddl = ", ".join(f"{identifier(name)} STRING" for name in columns)
    options = ", ".join(
        f"{literal(name)} = {literal(value)}" for name, value in CSV_OPTIONS.items()
    )
    partition_clause = (
        f"PARTITIONED BY ({identifier(partition)} STRING)" if partition else ""
    )
    _register_table(
        spark,
        table,
        f"({columns_ddl}) USING csv OPTIONS ({options}) {partition_clause}",
        path,
    )
    if partition:
        spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")


def _register_table(
    spark: SparkSession, table: str, definition: str, path: str
) -> None:
    """Create or refresh a table. Raise ``InputError`` if it already points to a different location."""
    require_input(spark, path)
    location = qualify_path(spark, path)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} {definition} LOCATION {literal(location)}"
    )
    registered_location = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").first()[0]
    )["location"]
    if qualify_path(spark, registered_location) != location:
        raise InputError(
            f"Table {table} already reads {registered_location}, not {location}; use another database"
        )
    spark.catalog.refreshTable(table)


def create_view(spark: SparkSession, view: str, query: str) -> DataFrame:
    """Create or replace a catalog view and return it as a DataFrame."""
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
    return spark.table(view)


@contextmanager
def temporary_view(rows: DataFrame) -> Iterator[str]:
    """Yield the name of a unique temp view over ``rows``. DataFrames created in the block stay valid after exit."""
    view_name = f"chartreach_{uuid.uuid4().hex}"
    rows.createTempView(view_name)
    try:
        yield view_name
    finally:
        rows.sparkSession.catalog.dropTempView(view_name)


def query_dataframe(rows: DataFrame, build_query: Callable[[str], str]) -> DataFrame:
    """Run a SQL query on ``rows``. ``build_query`` takes the temp view name and returns the SQL."""
    with temporary_view(rows) as view_name:
        return rows.sparkSession.sql(build_query(view_name))
