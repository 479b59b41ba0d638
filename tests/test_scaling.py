"""Test the query plan properties and join strategies that queries need to scale to large inputs."""

import re
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from chartreach import Study
from chartreach.analyses.entries import filter_year
from chartreach.plans.preparation import store_joined_table
from chartreach.queries import available_queries, inputs
from chartreach.sources.monthly import read_months, split_by_month
from tests.datasets import Dataset
from tests.helpers import (
    assert_same_rows,
    chart_row,
    get_query_plan,
    create_session_with_config,
    table,
)

QUESTIONS = [
    "chart_longevity",
    "feature_profile",
    "stream_correlation",
    "stream_concentration",
]
SINGLE_SCAN_QUERIES = [
    "chart_longevity_sql",
    "feature_profile_sql",
    "feature_profile",
    "stream_correlation",
    "chart_survival",
    "cohort_funnel",
    "cohort_stream_share",
    "region_similarity",
    "spread_from_origin",
    "stream_regression_by_region",
]
SINGLE_ROW_JOIN_QUERIES = [
    "prepare_joined_table",
    "cohort_chart_rows",
    "analysis_view",
    "stream_correlation_sql",
    "stream_spearman_correlation",
    "validate_raw_tables",
    "chart_slot_conflicts",
    "refresh_joined_table",
    "chart_revision_history",
    "artist_credit_tables",
    "song_version_groups",
    "streaming_cohort_join",
]


def capture_query_plans(query, *args):
    """Run a query and return the concatenated plans of its intermediate writes and final result."""
    plans = []

    def capture_write(df):
        plans.append(get_query_plan(df))
        return DataFrameWriter(df)

    with patch.object(ClassicDataFrame, "write", property(capture_write)):
        result_df = query(*args)
    return "\n\n".join([*plans, get_query_plan(result_df)])


def find_chart_scans(plan):
    return [
        node
        for node in plan.split("\n\n")
        if re.search(r"Location: .*charts\.parquet", node)
    ]


@pytest.mark.parametrize("name", QUESTIONS)
def test_questions_push_down_year_filter_prune_columns_and_avoid_python_udfs(
    spark, messy_dir, name
):
    plan = capture_query_plans(available_queries()[name], spark, messy_dir)
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop|SortAggregate", plan)
    assert find_chart_scans(plan)
    for scan in find_chart_scans(plan):
        assert "StringStartsWith(chart_date,2021)" in scan
        assert not re.search("artist|chart_rank|trend", scan)


@pytest.mark.parametrize("name", SINGLE_SCAN_QUERIES)
def test_query_scans_charts_and_parses_urls_once(spark, messy_dir, name):
    plan = capture_query_plans(available_queries()[name], spark, messy_dir)
    assert (len(find_chart_scans(plan)), plan.count("regexp_extract(url")) == (1, 1)


@pytest.mark.parametrize(
    "name",
    ["stream_concentration", "stream_concentration_sql", "stream_correlation_sql"],
)
def test_non_null_streams_filter_is_pushed_down_except_to_cohort_scan(
    spark, messy_dir, name
):
    scans = find_chart_scans(
        capture_query_plans(available_queries()[name], spark, messy_dir)
    )
    assert sorted("IsNotNull(streams)" in scan for scan in scans) == [False, True]


def test_reconciliation_scans_charts_twice_per_side(spark, messy_dir, monkeypatch):
    monkeypatch.setattr("chartreach.parallelism.MAX_CONCURRENT_ACTIONS", 1)
    assert (
        len(
            find_chart_scans(
                capture_query_plans(
                    available_queries()["path_reconciliation"], spark, messy_dir
                )
            )
        )
        == 4
    )


def test_salted_preparation_detects_hot_keys_without_extra_scan(
    shuffling_spark, messy_dir, tmp_path
):
    cohort = inputs.load_cohort(shuffling_spark, messy_dir)
    with patch.object(
        ClassicDataFrame, "sample", autospec=True, side_effect=ClassicDataFrame.sample
    ) as sample_spy:
        plan = capture_query_plans(
            lambda: store_joined_table(cohort, str(tmp_path)).joined
        )
    assert len(find_chart_scans(plan)) == 2 and "_lane" in plan
    assert not any(
        find_chart_scans(get_query_plan(call.args[0]))
        for call in sample_spy.call_args_list
    )


def test_top_n_limit_is_applied_before_shuffle(spark, messy_dir):
    plan = get_query_plan(
        available_queries()["top_tracks_by_region_month"](spark, messy_dir)
    )
    assert "row_number(), 10, Partial" in plan


def test_year_filter_prunes_month_partitions(spark, tmp_path):
    split_by_month(
        table(
            spark, "charts", [chart_row(day="2020-12-31"), chart_row(day="2021-01-01")]
        ),
        str(tmp_path),
    )
    plan = get_query_plan(
        filter_year(read_months(spark, str(tmp_path)), Study(year=2021))
    )
    assert re.search(r"PartitionFilters: .*StartsWith\(ym#\d+, 2021\)", plan)


@pytest.fixture(scope="module")
def without_broadcasts(spark, messy_dir):
    config = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.ansi.enabled": "false",
    }
    with ThreadPoolExecutor(5) as pool:
        dataset = Dataset(create_session_with_config(spark, config), messy_dir, pool)
        dataset.start(*SINGLE_ROW_JOIN_QUERIES)
        yield dataset


@pytest.mark.parametrize("name", SINGLE_ROW_JOIN_QUERIES)
def test_salted_joins_match_reference_sql(without_broadcasts, name):
    assert_same_rows(without_broadcasts.result(name), without_broadcasts.stated(name))
