"""The chart archive: quoted CSV partitioned by month, so a study scans only the partitions for its year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chartreach.functions.dates import month_key
from chartreach.functions.parsing import parse_loose_date
from chartreach.operators.projection import compute_once
from chartreach.schemas import CHART_COLUMNS, text_schema
from chartreach.sources.delimited import CSV_OPTIONS, RECORDS_PER_FILE, scan_csv
from chartreach.sources.partitioned import partitioned_writer

MONTH = "ym"
# An open CSV writer needs only a small buffer, so a task can keep one per month for thirty years of data.
OPEN_MONTHS = 360
# Row limit for rebalancing an export by month and writing it uncompressed (about 120 MB shuffled, 150 MB written).
MAX_GATHERED_ROWS = 1_000_000

_FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def clean_dates(charts: DataFrame) -> DataFrame:
    """Normalize dates to ``yyyy-MM-dd``, drop rows with unparseable dates, and add the month partition column."""
    parsed_df = compute_once(charts, chart_date=parse_loose_date().cast("string"))
    valid_df = parsed_df.where(col("chart_date").isNotNull())
    return valid_df.select(*CHART_COLUMNS, month_key("chart_date").alias(MONTH))


def split_by_month(
    charts: DataFrame,
    path: str,
    keep_other_months: bool = True,
    gzip: bool | None = None,
) -> None:
    """Write an export partitioned by month, fully overwriting each partition it covers.

    Spark stages the new partitions and commits them once all are written, so an interrupted load can simply
    be rerun. A small export is rebalanced, which produces one file per small partition. For a large export,
    each task writes directly to its own file in each partition, since a shuffle or sort would write every
    row to disk a second time.

    Unless ``gzip`` is set, large exports are gzipped and small ones are uncompressed. The files are not
    splittable either way, so compression costs no read parallelism, and an archive may mix both formats.
    """
    cleaned_df = clean_dates(charts)
    is_large = charts.count() > MAX_GATHERED_ROWS
    if not is_large:
        cleaned_df = cleaned_df.hint("rebalance", MONTH)
    if gzip is None:
        gzip = is_large
    (
        partitioned_writer(cleaned_df, MONTH, OPEN_MONTHS)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if keep_other_months else "static")
        .options(**CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE)
        .options(**(_FAST_GZIP if gzip else {}))
        .csv(path)
    )


def read_months(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive with its month column. Filtering on that column enables partition pruning."""
    return scan_csv(spark, path, text_schema([*CHART_COLUMNS, MONTH])).select(
        MONTH, *CHART_COLUMNS
    )
