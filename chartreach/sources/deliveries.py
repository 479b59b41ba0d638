"""Parse delivered CSV files, stored as one whole file per row, and flag malformed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length
from pyspark.sql.types import StructType

from chartreach.functions import records
from chartreach.schemas import CHARTS
from chartreach.sources.exports import with_fields
from chartreach.sources.filesystem import InputError, list_files, require_input

LARGE_FILE_BYTES = 8 * 1024 * 1024
RECORDS_PER_BLOCK = 2_000
# Maximum size of a file that a task may load as a single string.
MAX_WHOLE_FILE_BYTES = 256 * 1024 * 1024


def validate_file_sizes(spark: SparkSession, path: str) -> None:
    """Raise ``InputError`` if a file under ``path`` is too large to read whole. ``scan_export`` has no size limit."""
    require_input(spark, path)
    if (
        oversized_file := list_files(spark, [path])
        .where(col("length") > MAX_WHOLE_FILE_BYTES)
        .first()
    ):
        raise InputError(
            f"{oversized_file['path']} is too large to be read where it lies; load it with split or intake"
        )


def parse_deliveries(
    files: DataFrame,
    large_file_bytes: int = LARGE_FILE_BYTES,
    schema: StructType = CHARTS,
) -> DataFrame:
    """Parse each ``body`` into one row per non-header record: ``file_id``, the raw columns and ``well_formed``.

    Fields are mapped by position. Missing and empty fields become null and extra fields are dropped.
    ``well_formed`` is true when the field count matches the schema. Malformed records never fail the load.
    """
    explode_records_expr = (
        f"posexplode({records.records('block')}) AS (record_number, record)"
    )
    records_df = _blocks(files, large_file_bytes).selectExpr(
        "file_id", "block_number", explode_records_expr
    )
    return with_fields(
        records_df.where("block_number > 0 OR record_number > 0").select(
            "file_id", "record"
        ),
        schema,
    )


def _blocks(files: DataFrame, large_file_bytes: int) -> DataFrame:
    """Split large files into blocks of whole records and repartition them. Each small file is a single block."""
    is_large = octet_length("body") > large_file_bytes
    body_expr = records.without_byte_order_mark("body")
    explode_blocks_expr = f"posexplode({records.record_runs(body_expr, RECORDS_PER_BLOCK)}) AS (block_number, block)"
    large_file_blocks = files.where(is_large).selectExpr("file_id", explode_blocks_expr)
    small_file_blocks = files.where(~is_large).selectExpr(
        "file_id", "0 AS block_number", f"{body_expr} AS block"
    )
    return small_file_blocks.unionByName(
        large_file_blocks.repartition("file_id", "block_number")
    )
