"""Approximate aggregations using bounded-size sketches. Only the sketches are shuffled, never the input rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
    year,
)

from chartreach.analyses.entries import chart_entries, filter_dated_rows
from chartreach.functions.dates import month_key

# 2^13 HyperLogLog registers give a standard error of 1.2%, in at most 8 KB.
HLL_REGISTER_BITS = 13
# 2^12 retained hashes give a Jaccard standard error of at most 0.01, in about 32 KB.
THETA_ENTRY_BITS = 12
# A KLL sketch of this width has a normalized rank error of about 0.01%, in about 200 KB.
QUANTILE_SKETCH_WIDTH = 8_192
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_track_sketches(charts: DataFrame) -> DataFrame:
    """Count ``entries`` and build a mergeable HyperLogLog ``sketch`` of track ids per region and month."""
    by_region_month = chart_entries(charts).groupBy(
        "region", trunc("day", "month").alias("month")
    )
    sketch = hll_sketch_agg("track_id", HLL_REGISTER_BITS)
    sketches = by_region_month.agg(count("*").alias("entries"), sketch.alias("sketch"))
    return sketches.select(
        "region", month_key("month").alias("ym"), "entries", "sketch"
    )


def estimate_distinct_tracks(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct tracks per region and month, per region, per month and overall."""
    return sketches.cube("region", "ym").agg(
        F.sum("entries").alias("entries"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_tracks"),
    )


def estimate_stream_quantiles(charts: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of streams per region and year.

    Each quantile is an observed value. ``percentile_approx`` would cast to double and lose precision on large values.
    """
    rows = filter_dated_rows(charts, "streams").where(col("streams").isNotNull())
    sketch = kll_sketch_agg_bigint("streams", QUANTILE_SKETCH_WIDTH)
    yearly_stats = rows.groupBy("region", year("day").alias("chart_year")).agg(
        count("*").alias("row_count"),
        kll_sketch_get_quantile_bigint(sketch, lit(list(QUANTILES.values()))).alias(
            "quantiles"
        ),
    )
    quantiles = (
        col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return yearly_stats.select("region", "chart_year", "row_count", *quantiles)


def estimate_region_overlap(charts: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of charted tracks per year and pair of regions.

    The self-join has one sketch per region and year on each side, so it produces exactly the result rows.
    """
    by_year_region = chart_entries(charts).groupBy(
        year("day").alias("chart_year"), "region"
    )
    sketches = by_year_region.agg(theta_sketch_agg("track_id", THETA_ENTRY_BITS))
    a, b = (sketches.toDF("chart_year", f"region_{side}", side) for side in ("a", "b"))
    intersection_size, union_size = (
        theta_sketch_estimate(set_op("a", "b"))
        for set_op in (theta_intersection, theta_union)
    )
    pairs = a.join(b, "chart_year").where(col("region_a") < col("region_b"))
    jaccard = least(intersection_size / union_size, lit(1.0))
    return pairs.select(
        "chart_year", "region_a", "region_b", jaccard.alias("approx_jaccard")
    )
