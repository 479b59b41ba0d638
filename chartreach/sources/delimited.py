"""Read and write quoted CSV that round-trips text losslessly, including result folders in that format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from chartreach.functions.parsing import parse_decimal, parse_integer
from chartreach.parallelism import has_too_few_splits
from chartreach.schemas import text_schema
from chartreach.sources.filesystem import require_input

# RFC 4180 with a header. Spark's defaults escape with a backslash and trim on write, which corrupts titles.
# An explicit line separator stops the reader from normalizing line endings inside values.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

# Multiline CSV is not splittable, so output files are capped at about 100 MB. The lower limit
# applies when a small table would otherwise produce too few files to keep most cores busy.
RECORDS_PER_FILE = 500_000
RECORDS_PER_SMALL_FILE = 64_000

NULL_MARKER = r"\N"
# Text that a reader would mistake for the null marker or, at the start of a file, for a byte order mark.
_NEEDS_ESCAPE_PATTERN = r"(\\+N\z|\\*\uFEFF)"


def scan_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by this library, skipping each file's header and mapping fields by position."""
    require_input(spark, path)
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def write_csv(
    rows: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Overwrite ``path`` with CSV files that have headers. Sort order is preserved across files in name order."""
    rows.write.mode("overwrite").options(
        **CSV_OPTIONS, maxRecordsPerFile=records_per_file
    ).csv(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Export a DataFrame scanned directly from files as CSV, writing enough files for parallel reads."""
    write_csv(
        df, path, RECORDS_PER_SMALL_FILE if has_too_few_splits(df) else RECORDS_PER_FILE
    )


def write_delimited(rows: DataFrame, path: str, sep: str = ",") -> None:
    r"""Overwrite ``path`` with delimited text for warehouse loaders: no header, null as ``\N``.

    Text that could be mistaken for a null marker or byte order mark is escaped with an extra backslash,
    which ``load_delimited`` removes.
    """
    escaped_df = _replace_in_text(rows, rf"\A{_NEEDS_ESCAPE_PATTERN}", r"\\$1")
    writer = escaped_df.write.mode("overwrite").options(
        **CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE
    )
    writer.csv(path, sep=sep, header=False, nullValue=NULL_MARKER)


def load_result(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read all CSV files in a result folder into one DataFrame, applying the schema by position.

    ``schema_ddl`` is a DDL column list. Unparseable numeric values become null.
    """
    require_input(spark, path)
    schema = StructType.fromDDL(schema_ddl)
    reader = spark.read.schema(text_schema(schema.names)).options(**CSV_OPTIONS)
    return cast_columns(reader.csv(path, pathGlobFilter="*.csv"), schema)


def load_delimited(
    spark: SparkSession, path: str, schema_ddl: str, sep: str = ","
) -> DataFrame:
    """Read files written by ``write_delimited``, applying the schema by position."""
    require_input(spark, path)
    schema = StructType.fromDDL(schema_ddl)
    reader = spark.read.schema(text_schema(schema.names)).options(**CSV_OPTIONS)
    raw_df = reader.csv(path, sep=sep, header=False, nullValue=NULL_MARKER)
    return _replace_in_text(
        cast_columns(raw_df, schema), rf"\A\\{_NEEDS_ESCAPE_PATTERN}", "$1"
    )


def cast_columns(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to the types in ``schema``. Values invalid for their numeric type become null."""
    return raw_df.select(*(_cast_field(field).alias(field.name) for field in schema))


def _cast_field(field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return col(field.name)
    if isinstance(field.dataType, IntegralType):
        return parse_integer(field.name, field.dataType.simpleString())
    return parse_decimal(field.name)


def _replace_in_text(rows: DataFrame, pattern: str, replacement: str) -> DataFrame:
    string_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]
    return rows.withColumns(
        {name: regexp_replace(name, pattern, replacement) for name in string_columns}
    )
