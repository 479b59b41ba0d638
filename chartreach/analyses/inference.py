"""Statistical tests and regression models that extend the means and correlations of the four questions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc,
    exists,
    log,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from chartreach.analyses.audio import min_audio_features
from chartreach.analyses.cohort import Cohort
from chartreach.analyses.entries import positive_streams
from chartreach.analyses.questions import MIN_REGION_ROWS
from chartreach.functions.statistics import clamp, f_upper_tail, mean, sum_of_squares
from chartreach.operators.joins import salted_join
from chartreach.operators.linear import least_squares
from chartreach.operators.moments import covariance_name, moments, pool_moments
from chartreach.operators.ranking import centred_rank, cumulative_counts
from chartreach.schemas import PROFILE_VALUES, STREAM_PREDICTORS, STYLE_VALUES
from chartreach.sources.scratch import materialize
from chartreach.sources.tables import small_table

MIN_P_VALUE = 1e-9
# A sum of squares computed by subtraction is treated as floating-point error below this fraction of the total.
CANCELLATION_TOLERANCE = 1e-13


def compute_longevity_confidence(spans: DataFrame, prior_spans: int = 10) -> DataFrame:
    """Compute regional longevity (question 1) with standard errors and a shrinkage estimate.

    Shrinkage prevents a region with a single long span from leading the ranking. ``shrunk_chart_days`` is the
    region's mean after adding ``prior_spans`` pseudo-observations at the global mean. Results are sorted by it
    in descending order.
    """
    region_stats = spans.dropna(subset=["region", "chart_days"]).groupBy("region")
    region_stats = region_stats.agg(
        F.count("*").alias("track_count"),
        avg("chart_days").alias("avg_chart_days"),
        (stddev_samp("chart_days") / sqrt(F.count("*"))).alias("standard_error"),
    )
    count = col("track_count")
    total_days = col("track_count") * col("avg_chart_days")
    # The unpartitioned window is safe because there is only one row per region.
    global_mean = F.sum(total_days).over(Window.partitionBy()) / F.sum(count).over(
        Window.partitionBy()
    )
    estimates = region_stats.withColumn(
        "shrunk_chart_days",
        (total_days + prior_spans * global_mean) / (count + prior_spans),
    )
    return estimates.orderBy(desc("shrunk_chart_days"), "region")


def get_distinct_region_tracks(cohort: Cohort) -> DataFrame:
    """Return one row per track and region in the joined table, with the track's canonical audio features."""
    region_tracks = cohort.totals(
        ["region"], {"rows": F.count("*")}, catalogue={"audio": min_audio_features()}
    )
    return region_tracks.where(col("region").isNotNull()).select(
        "track_id", "region", "audio.*"
    )


def region_feature_anova(
    cohort: Cohort, features: Sequence[str] = PROFILE_VALUES
) -> DataFrame:
    """Run a one-way ANOVA of each feature across regions, using each region's distinct tracks."""
    region_tracks = get_distinct_region_tracks(cohort)
    group_moments = _compute_moments(
        region_tracks.unpivot("region", list(features), "feature", "value"),
        "feature",
        "region",
    )
    feature_window = Window.partitionBy("feature")
    grand_mean = F.sum(col("size") * col("mean")).over(feature_window) / F.sum(
        "size"
    ).over(feature_window)
    feature_stats = (
        group_moments.withColumn(
            "between", col("size") * (col("mean") - grand_mean) ** 2
        )
        .groupBy("feature")
        .agg(
            F.count("*").alias("region_count"),
            F.sum("size").alias("observations"),
            F.sum("between").alias("between"),
            F.sum("squares").alias("within"),
        )
    )
    requested_features = small_table(
        region_tracks.sparkSession, [(name,) for name in features], "feature string"
    )
    feature_stats = requested_features.join(feature_stats, "feature", "left").fillna(0)

    ss_between = col("between")
    ss_within = col("within")
    dof_between = col("region_count") - 1
    dof_within = col("observations") - col("region_count")
    is_defined = (dof_between > 0) & (ss_within > 0)
    f_statistic = when(
        is_defined, try_divide(ss_between * dof_within, ss_within * dof_between)
    )
    return feature_stats.select(
        "feature",
        "region_count",
        "observations",
        f_statistic.alias("f_statistic"),
        when(is_defined, try_divide(ss_between, ss_between + ss_within)).alias(
            "eta_squared"
        ),
        clamp(
            f_upper_tail(f_statistic, dof_between, dof_within), MIN_P_VALUE, 1.0
        ).alias("p_value"),
    )


def compute_region_feature_contrast(
    cohort: Cohort, features: Sequence[str] = STYLE_VALUES
) -> DataFrame:
    """Compute Welch's t-statistic per feature between tracks that charted in a region and tracks that did not.

    The tracks that missed a region are never materialized. Their moments are derived by subtracting the
    region's moments from the overall moments.
    """
    region_tracks = materialize(
        get_distinct_region_tracks(cohort).select("track_id", "region", *features),
        "repertoires",
    )
    feature_values = (
        region_tracks.drop("region")
        .distinct()
        .unpivot([], list(features), "feature", "value")
    )
    overall_moments = _compute_moments(feature_values, "feature").select(
        "feature", struct("size", "mean", "squares").alias("all")
    )
    level = struct("value", "count")
    level_stats = feature_values.groupBy("feature", "value").count().groupBy("feature")
    level_stats = level_stats.agg(
        F.count("*").alias("levels"), array(F.min(level), F.max(level)).alias("ends")
    )
    region_moments = _compute_moments(
        region_tracks.unpivot("region", list(features), "feature", "value"),
        "feature",
        "region",
    )

    reached_size = col("size")
    reached_ss = col("squares")
    missed_size = col("all.size") - reached_size
    mean_diff = (col("mean") - col("all.mean")) * col("all.size") / missed_size
    remaining_ss = (
        col("all.squares")
        - reached_ss
        - mean_diff**2 * reached_size * missed_size / col("all.size")
    )
    missed_ss = when(
        remaining_ss > CANCELLATION_TOLERANCE * col("all.squares"), remaining_ss
    ).otherwise(0.0)
    standard_error = sqrt(
        reached_ss / (reached_size - 1) / reached_size
        + missed_ss / (missed_size - 1) / missed_size
    )
    # Both groups have zero variance if the feature has two distinct values and the region contains
    # exactly the tracks with one of them.
    matches_one_level = exists(
        "ends", lambda x: (x["value"] == col("mean")) & (x["count"] == reached_size)
    )
    both_constant = (col("levels") == 2) & (reached_ss == 0) & matches_one_level

    group_stats = region_moments.join(
        overall_moments.join(level_stats, "feature"), "feature"
    ).where((reached_size >= 2) & (missed_size >= 2))
    return group_stats.select(
        "region",
        "feature",
        reached_size.alias("reached_tracks"),
        missed_size.alias("missed_tracks"),
        col("mean").alias("reached_mean"),
        (col("mean") - mean_diff).alias("missed_mean"),
        when(~both_constant, try_divide(mean_diff, standard_error)).alias(
            "t_statistic"
        ),
    )


def _compute_moments(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count("*").alias("size"),
        mean("value").alias("mean"),
        sum_of_squares("value").alias("squares"),
    )


def stream_spearman_correlation(
    cohort: Cohort, min_rows: int = MIN_REGION_ROWS
) -> DataFrame:
    """Compute Spearman correlations between streams and audio features (question 3) to limit outlier influence.

    Individual rows are never sorted. Ranks are derived from cumulative counts of distinct values and centred
    on 0, which reduces the correlation to sums of products.
    """
    row_count, rank = col("rows"), col("rank")
    value_counts = (
        cohort.joined_table()
        .where(col("region").isNotNull())
        .groupBy("region", "streams", *STREAM_PREDICTORS)
    )
    value_counts = materialize(
        value_counts.agg(F.count("streams").alias("rows")).where(row_count > 0), "cells"
    )

    stream_counts = value_counts.groupBy("region", "streams").agg(
        F.sum(row_count).alias("count")
    )
    stream_ranks = cumulative_counts(stream_counts, ["region"], "streams").where(
        col("total") >= min_rows
    )
    stream_ranks = stream_ranks.select(
        "region", "streams", centred_rank().alias("rank")
    )
    rank_sums = (
        salted_join(
            value_counts,
            stream_ranks,
            ["region", "streams"],
            spread_by=list(STREAM_PREDICTORS),
        )
        .groupBy("region", *STREAM_PREDICTORS)
        .agg(
            F.sum(row_count).alias("count"),
            F.sum(row_count * rank).alias("ranks"),
            F.sum(row_count * rank**2).alias("squares"),
        )
    )

    sum_columns = ("count", "ranks", "squares")
    feature_counts = (
        rank_sums.unpivot(
            ["region", *sum_columns], list(STREAM_PREDICTORS), "feature", "value"
        )
        .groupBy("region", "feature", "value")
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
    )
    denominator = sqrt(F.sum("squares")) * sqrt(F.sum(col("count") * rank**2))
    correlations = (
        cumulative_counts(feature_counts, ["region", "feature"], "value")
        .withColumn("rank", centred_rank())
        .groupBy("region", "feature")
        .agg(
            F.sum("count").alias("cnt"),
            try_divide(F.sum(rank * col("ranks")), denominator).alias("r"),
        )
    )
    correlation_columns = (
        clamp(F.max(when(col("feature") == name, col("r"))), -1.0, 1.0).alias(
            f"corr_{short_name}"
        )
        for name, short_name in STREAM_PREDICTORS.items()
    )
    return correlations.groupBy("region").agg(
        *correlation_columns, F.max("cnt").alias("cnt")
    )


def stream_regression_by_region(
    cohort: Cohort, min_rows: int = MIN_REGION_ROWS, min_tracks: int = 8
) -> DataFrame:
    """Fit a multiple linear regression of log streams on audio features for each region."""
    target = log(positive_streams())
    has_variance = F.min(target) < F.max(target)
    target_aggregates = {
        "target": when(has_variance, avg(target)).otherwise(F.min(target)),
        covariance_name("target", "target"): when(
            has_variance, var_pop(target)
        ).otherwise(0.0),
    }
    audio_aggregates = moments(
        list(combinations_with_replacement(STREAM_PREDICTORS, 2))
    )
    track_region_stats = cohort.totals(
        ["region"], {"cnt": F.count(target)}, target_aggregates, audio_aggregates
    )
    valid_stats = track_region_stats.where(col("region").isNotNull() & (col("cnt") > 0))

    column_pairs = list(
        combinations_with_replacement([*STREAM_PREDICTORS, "target"], 2)
    )
    region_moments = pool_moments(
        valid_stats, ["region"], "cnt", column_pairs, {"tracks": F.count("*")}
    )
    eligible_regions = region_moments.where(
        (col("cnt") >= min_rows) & (col("tracks") >= min_tracks)
    )
    coefficients = (
        col("fit")[name].alias(f"coef_{short_name}")
        for name, short_name in STREAM_PREDICTORS.items()
    )
    fitted = least_squares(eligible_regions, list(STREAM_PREDICTORS), "target")
    return fitted.select(
        "region", "cnt", "fit.intercept", *coefficients, "fit.r_squared"
    )
