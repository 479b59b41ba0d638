"""Quarantine raw rows that the analyses would silently drop, null out or double-count."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, count, count_if, lit, size, when

from chartreach.analyses.quality import (
    get_chart_rules,
    validate_charts,
    validate_features,
    get_feature_rules,
)
from chartreach.parallelism import run_concurrently
from chartreach.schemas import CHARTS, FEATURES
from chartreach.sources.exports import read_input
from chartreach.sources.filesystem import join_path, require_disjoint_paths
from chartreach.sources.tables import write_by_verdict


def validate_raw_tables(
    spark: SparkSession, charts_path: str, features_path: str, output_dir: str
) -> DataFrame:
    """Split both tables into passed and quarantined rows, and return failure counts per rule.

    Rows are written unchanged, plus a ``broken_rules`` column, to ``<output_dir>/<table>/verdict=passed`` and
    ``<output_dir>/<table>/verdict=quarantined``. The counts are computed from the written data.
    """
    require_disjoint_paths(
        spark,
        [charts_path, features_path],
        [join_path(output_dir, table_name) for table_name in ("charts", "features")],
    )
    charts = read_input(spark, charts_path, CHARTS)
    features = read_input(spark, features_path, FEATURES)
    chart_summary, feature_summary = run_concurrently(
        spark,
        [
            lambda: _write_validated_rows(
                validate_charts(charts), get_chart_rules(), output_dir, "charts"
            ),
            lambda: _write_validated_rows(
                validate_features(features), get_feature_rules(), output_dir, "features"
            ),
        ],
    )
    return chart_summary.unionByName(feature_summary)


def _write_validated_rows(
    validated_df: DataFrame, rules: Iterable[str], output_dir: str, table_name: str
) -> DataFrame:
    verdict = when(size("broken_rules") == 0, "passed").otherwise("quarantined")
    written_df = write_by_verdict(
        validated_df.withColumn("verdict", verdict), join_path(output_dir, table_name)
    )
    failure_count_exprs = (
        count_if(array_contains("broken_rules", rule)).alias(rule) for rule in rules
    )
    counts = written_df.agg(count("*").alias("checked_rows"), *failure_count_exprs)
    counts_by_rule = counts.unpivot("checked_rows", None, "rule", "failed_rows")
    return counts_by_rule.select(
        lit(table_name).alias("table_name"), "rule", "failed_rows", "checked_rows"
    )
