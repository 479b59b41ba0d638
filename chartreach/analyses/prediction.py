"""Predictive models for track reach, regional stream forecasts and track recommendations."""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    date_add,
    explode,
    greatest,
    lit,
    log1p,
    sequence,
    year,
)

from chartreach.analyses.cohort import filter_cohort_members
from chartreach.analyses.entries import (
    filter_dated_rows,
    get_first_entry_dates,
    has_positive_streams,
    with_parsed_columns,
)
from chartreach.analyses.questions import MIN_WIDE_REACH_REGIONS
from chartreach.functions.statistics import sum_where, varies
from chartreach.operators.linear import least_absolute_deviations, linear_combination
from chartreach.operators.recommender import recommend
from chartreach.schemas import AUDIO_VALUES
from chartreach.sources.scratch import materialize
from chartreach.study import DEFAULT_STUDY, Study

# Autoregressive lags in days. The smallest is the forecast horizon and serves as the baseline.
FORECAST_LAGS = (7, 8, 14, 15, 21, 28)


def wide_reach_classifier(
    charts: DataFrame,
    catalogue: DataFrame,
    first_test_year: int,
    min_regions: int = MIN_WIDE_REACH_REGIONS,
) -> DataFrame:
    """Predict from audio features whether a track will chart in at least ``min_regions`` regions.

    A logistic regression is trained on tracks that first charted before ``first_test_year`` and scores the
    rest. ``wide`` is the actual outcome. ``probability`` is null unless the training set contains both classes.
    """
    reach = get_first_entry_dates(charts).groupBy("track_id")
    reach = reach.agg(
        (count("*") >= min_regions).alias("wide"),
        year(F.min("first_day")).alias("first_year"),
    )
    tracks = materialize(reach.join(catalogue, "track_id"), "tracks").withColumns(
        {
            "features": array_to_vector(array(*AUDIO_VALUES)),
            "label": col("wide").cast("double"),
        }
    )
    is_test = col("first_year") >= first_test_year
    train = tracks.where(~is_test)
    test = tracks.where(is_test)
    if not train.agg(varies("label")).first()[0]:
        return test.select(
            "track_id", "wide", lit(None).cast("double").alias("probability")
        )
    predictions = LogisticRegression().fit(train).transform(test)
    return predictions.select(
        "track_id", "wide", vector_to_array("probability")[1].alias("probability")
    )


def region_stream_forecast(
    charts: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Return week-ahead forecasts and actual daily streams per region from ``start_date`` to ``end_date``.

    All regions share one autoregressive model. It is initialized with the seasonal naive baseline (the value
    a week earlier) and fitted by least absolute deviations on data up to a week before ``start_date``.
    """
    rows = filter_dated_rows(charts, "streams").where(has_positive_streams())
    daily_streams = rows.groupBy("region", "day").agg(F.sum("streams").alias("streams"))
    # Explode each daily total to the dates that use it as a lag feature, so days without streams need no rows.
    lags = {f"lag_{days}": days for days in FORECAST_LAGS}
    history = (
        daily_streams.withColumn("lag", explode(lit([0, *FORECAST_LAGS])))
        .groupBy("region", date_add("day", "lag").alias("chart_date"))
        .agg(
            *(
                sum_where(col("lag") == days, "streams").alias(name)
                for name, days in {"actual": 0, **lags}.items()
            )
        )
    )
    history = materialize(history, "history")

    baseline_column = next(iter(lags))
    train = history.where(
        col("chart_date") <= start_date - datetime.timedelta(days=lags[baseline_column])
    )
    weights = least_absolute_deviations(
        train, list(lags), "actual", [float(name == baseline_column) for name in lags]
    )

    active_regions = (
        history.where((col("chart_date") < start_date) & (col("actual") > 0))
        .select("region")
        .distinct()
    )
    date_spine = active_regions.withColumn(
        "chart_date", explode(sequence(lit(start_date), lit(end_date)))
    )
    forecast_period = history.where(col("chart_date").between(start_date, end_date))
    forecast = greatest(linear_combination(list(lags), weights), lit(0.0))
    forecast_inputs = date_spine.join(
        forecast_period, ["region", "chart_date"], "left"
    ).fillna(0)
    return forecast_inputs.select(
        "region",
        "chart_date",
        "actual",
        col(baseline_column).alias("baseline"),
        forecast.alias("forecast"),
    )


def region_track_recommendations(
    charts: DataFrame, study: Study = DEFAULT_STUDY, top_n: int = 10
) -> DataFrame:
    """Recommend the cohort tracks each region is most likely to stream, among those that never charted there.

    A track's implicit rating (``strength``) is ``1 + log1p(total streams)`` in each region where it charted,
    in any year. ``score`` is the rating predicted from the track's ratings in other regions.
    """
    rows = with_parsed_columns(
        charts.where(col("region").isNotNull()), "track_id", "streams"
    )
    ratings = rows.groupBy("track_id", "region").agg(
        (1 + log1p(sum_where(has_positive_streams(), "streams"))).alias("strength"),
        bool_or(study.in_year()).alias("in_year"),
    )
    cohort_ratings = filter_cohort_members(
        ratings, study.in_origin() & col("in_year")
    ).drop("in_year")
    recommendations = recommend(
        cohort_ratings.withColumnsRenamed({"region": "user", "track_id": "item"}), top_n
    )
    return recommendations.withColumnsRenamed({"user": "region", "item": "track_id"})
