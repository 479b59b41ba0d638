"""Queries and reports for the four study questions, using the joined table or the catalog view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartreach.analyses import inference, questions, view_questions
from chartreach.analyses.quality import reconcile_results
from chartreach.analyses.sql_questions import JOINED_TABLE_QUESTIONS, VIEW_QUESTIONS
from chartreach.analyses.view import analysis_view
from chartreach.parallelism import run_concurrently
from chartreach.plans import answers
from chartreach.queries import inputs


def chart_longevity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 1: how long do the cohort's tracks stay on each region's charts?"""
    return questions.chart_longevity(inputs.load_cohort(spark, data_dir))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 2: what is the cohort's audio feature profile in each region?"""
    return questions.feature_profile(inputs.load_cohort(spark, data_dir))


def stream_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 3: how do streams correlate with audio features in each region?"""
    return questions.stream_correlation(inputs.load_cohort(spark, data_dir))


def stream_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 4: which widely charted tracks have the highest stream concentration?"""
    return questions.stream_concentration(inputs.load_cohort(spark, data_dir))


def analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four results from the stored joined table as CSV, and read them back in long format."""
    folder = inputs.folder_with_joined_table(spark, data_dir)
    answers.publish_answers(spark, folder)
    return answers.to_long_format(answers.read_answers(spark, folder))


def chart_longevity_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run question 1 on the view, where a title change does not split a track's span."""
    return view_questions.chart_longevity(
        *inputs.load_charts_and_features(spark, data_dir)
    )


def feature_profile_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run question 2 on the view, including tracks with incomplete audio features."""
    return view_questions.feature_profile(
        *inputs.load_charts_and_features(spark, data_dir)
    )


def stream_correlation_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run question 3 on the view, counting only rows that have a stream count."""
    return view_questions.stream_correlation(
        *inputs.load_charts_and_features(spark, data_dir)
    )


def stream_concentration_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run question 4 on the view: the 30 most concentrated tracks, using population standard deviation."""
    return view_questions.stream_concentration(
        *inputs.load_charts_and_features(spark, data_dir)
    )


def catalog_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four results from catalog tables as delimited text, and read them back in long format."""
    folder = inputs.folder_with_csv_exports(spark, data_dir)
    answers.publish_sql_answers(answers.register_analysis_view(spark, folder), folder)
    return answers.to_long_format(answers.read_sql_answers(spark, folder))


def path_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each metric computed from the joined table against the same metric from the view."""
    materialize_tasks = [
        lambda: answers.materialize_analysis_columns(
            inputs.load_cohort(spark, data_dir).joined_table()
        ),
        lambda: answers.materialize_analysis_columns(
            analysis_view(*inputs.load_charts_and_features(spark, data_dir))
        ),
    ]
    joined, view = run_concurrently(spark, materialize_tasks)
    return reconcile_results(
        answers.to_long_format(JOINED_TABLE_QUESTIONS.answer(joined)),
        answers.to_long_format(VIEW_QUESTIONS.answer(view)),
    )


def longevity_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 20 regions where cohort tracks chart longest."""
    return inputs.build_report_from_result(
        chart_longevity(spark, data_dir), "longevity_leaders"
    )


def normalized_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the audio profile of the 20 most active regions, min-max scaled across those regions."""
    return inputs.build_report_from_result(
        feature_profile(spark, data_dir), "normalized_profile"
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report correlations between streams and audio features for the 20 most active regions."""
    return inputs.build_report_from_result(
        stream_correlation(spark, data_dir), "correlation_matrix"
    )


def concentration_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 15 and bottom 15 tracks by stream concentration."""
    return inputs.build_report_from_result(
        stream_concentration(spark, data_dir), "concentration_extremes"
    )


def longevity_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by chart longevity (question 1), accounting for small sample sizes."""
    return inference.compute_longevity_confidence(
        questions.chart_spans(inputs.load_cohort(spark, data_dir))
    )


def region_feature_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use ANOVA to test whether regional differences in audio features (question 2) are significant."""
    return inference.region_feature_anova(inputs.load_cohort(spark, data_dir))


def region_feature_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the audio features of cohort tracks that charted in each region with those that did not."""
    return inference.compute_region_feature_contrast(
        inputs.load_cohort(spark, data_dir)
    )


def stream_spearman_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run question 3 with Spearman rank correlation, which is robust to outliers."""
    return inference.stream_spearman_correlation(inputs.load_cohort(spark, data_dir))


def stream_regression_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each audio feature's effect on a region's streams, controlling for the other features."""
    return inference.stream_regression_by_region(inputs.load_cohort(spark, data_dir))
