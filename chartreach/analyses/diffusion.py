"""Analyses of track diffusion across markets and similarity between markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_list,
    datediff,
    desc,
    exp,
    log,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from chartreach.analyses.cohort import is_cohort_member, filter_cohort_members
from chartreach.analyses.entries import (
    filter_year,
    get_first_entry_dates,
    has_track_id,
    positive_streams,
    with_parsed_columns,
)
from chartreach.functions.statistics import clamp, sum_where
from chartreach.functions.text import is_global_region
from chartreach.operators.cooccurrence import (
    cross_products,
    precedence_counts,
    with_diagonal_totals,
)
from chartreach.operators.effects import additive_residuals
from chartreach.operators.graphs import pagerank
from chartreach.operators.itemsets import frequent_itemsets
from chartreach.operators.ranking import is_median_value
from chartreach.sources.scratch import materialize
from chartreach.study import DEFAULT_STUDY, Study


def spread_from_origin(charts: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Summarize how many days cohort tracks enter each other region before or after the origin market."""
    presence = with_parsed_columns(charts, "track_id", "day").groupBy(
        "track_id", "region"
    )
    presence = presence.agg(
        F.min("day").alias("first_day"), bool_or(study.in_year()).alias("in_year")
    )
    origin_day = F.min(when(study.in_origin(), col("first_day"))).over(
        Window.partitionBy("track_id")
    )
    first_entries = filter_cohort_members(presence, study.in_origin() & col("in_year"))
    lag, count = col("lag"), col("count")
    foreign_lags = first_entries.withColumn(
        "lag", datediff("first_day", origin_day)
    ).where(~study.in_origin() & lag.isNotNull())

    # Distinct lags per region are bounded by the date range, so each histogram fits in one window partition.
    region_window = Window.partitionBy("region")
    window_counts = {
        "below": F.sum(count).over(region_window.orderBy(lag)) - count,
        "total": F.sum(count).over(region_window),
    }
    histogram = foreign_lags.groupBy("region", "lag").count().withColumns(window_counts)
    return histogram.groupBy("region").agg(
        F.sum(count).alias("track_count"),
        sum_where(lag < 0, "count").alias("earlier"),
        sum_where(lag == 0, "count").alias("same_day"),
        sum_where(lag > 0, "count").alias("later"),
        (F.sum(lag * count) / F.sum(count)).alias("mean_lag"),
        avg(when(is_median_value(), lag)).alias("median_lag"),
    )


def region_similarity(presence: DataFrame) -> DataFrame:
    """Compute Jaccard similarity of tracks and cosine similarity of streams for region pairs that share a track."""
    products = cross_products(
        presence, "track_id", "region", {"product": ("streams", "streams")}
    )
    pairs = with_diagonal_totals(products, ["shared", "product"]).where(
        col("a") < col("b")
    )
    cosine = try_divide("product", sqrt("product_of_a") * sqrt("product_of_b"))
    return pairs.select(
        col("a").alias("region_a"),
        col("b").alias("region_b"),
        col("shared").alias("shared_tracks"),
        (
            col("shared") / (col("shared_of_a") + col("shared_of_b") - col("shared"))
        ).alias("jaccard"),
        clamp(cosine, 0.0, 1.0).alias("cosine"),
    )


def region_influence_rank(charts: DataFrame) -> DataFrame:
    """Rank markets by PageRank, weighting each edge by the number of tracks that entered its target before its source."""
    first_entries = get_first_entry_dates(charts).withColumn(
        "first_day", unix_date("first_day")
    )
    pairs = materialize(
        precedence_counts(first_entries, "track_id", "region", "first_day"),
        "precedence",
    )
    lead_counts = pairs.groupBy(col("a").alias("node")).agg(
        F.sum("a_first").alias("leads")
    )
    follow_counts = pairs.groupBy(col("b").alias("node")).agg(
        F.sum("a_first").alias("follows")
    )

    edges = pairs.select(
        col("b").alias("source"),
        col("a").alias("target"),
        col("a_first").alias("weight"),
    )
    nodes = pairs.where(col("a") == col("b")).select(col("a").alias("node"))
    scores = pagerank(nodes, edges.where(col("weight") > 0))
    ranked = (
        lead_counts.join(follow_counts, "node")
        .join(scores, "node")
        .withColumnRenamed("node", "region")
    )
    return ranked.orderBy(desc("score"), "region")


def find_frequent_region_sets(
    presence: DataFrame,
    study: Study = DEFAULT_STUDY,
    max_size: int = 4,
    min_support: float = 0.02,
) -> DataFrame:
    """Find frequent itemsets of foreign markets in which the same cohort tracks chart, with support and lift."""
    baskets = (
        presence.where(~study.in_origin())
        .groupBy("track_id")
        .agg(collect_list("region").alias("regions"))
    )
    itemsets = frequent_itemsets(
        baskets, "track_id", "regions", max_size, min_support, min_count=2
    )
    return itemsets.withColumnsRenamed({"items": "regions", "count": "track_count"})


def track_market_lift(charts: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Compute mean streams per track and country in the study year, and their ``lift`` over expected streams.

    Expected streams are the product of a track popularity effect and a market size effect, both fitted to the log means.
    """
    entries = with_parsed_columns(
        filter_year(charts, study), "track_id", "day", "streams"
    ).where(has_track_id())
    valid_streams = when(col("day").isNotNull(), positive_streams())
    means = entries.groupBy("track_id", "region").agg(
        avg(valid_streams).alias("avg_streams")
    )
    flagged = means.select(
        "track_id",
        "region",
        is_cohort_member(study.in_origin()).alias("in_cohort"),
        "avg_streams",
    )
    country_means = materialize(
        flagged.where(col("avg_streams").isNotNull() & ~is_global_region()), "cells"
    )

    fitted = additive_residuals(
        country_means.withColumn("level", log("avg_streams")),
        "track_id",
        "region",
        "level",
    )
    lift = exp("residual")
    return fitted.select(
        *country_means.columns,
        (col("avg_streams") / lift).alias("expected_streams"),
        lift.alias("lift"),
    )
