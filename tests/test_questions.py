"""Test the study's analysis rules on small synthetic inputs with hand-computed expected results."""

from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql.functions import explode, lit, sequence

from chartreach import Cohort, Study
from chartreach.analyses import questions, reports, view_questions
from chartreach.analyses.cohort import prepare_counts
from chartreach.analyses.sql_questions import JOINED_TABLE_QUESTIONS, VIEW_QUESTIONS
from chartreach.analyses.view import analysis_view
from chartreach.plans.layout import ANSWER_LAYOUTS
from chartreach.schemas import JOINED
from chartreach.sources.tables import small_table
from tests.helpers import assert_same_rows, chart_row, feature_row, table, tuples

# A1 is the base case, with one retitled row and one URL variant. B2 charted in the origin region the year before
# the study, C3 is missing an audio feature value and D4 is not in the catalogue.
CHARTS = [
    chart_row("A1", "2021-01-01", "South Korea", streams="10.0"),
    chart_row("A1", "2021-01-11", "South Korea", streams=None),
    chart_row("A1", "2021-02-01", "Japan", streams="20"),
    chart_row("A1", "2021-02-05", "Japan", streams="99", title="Remix"),
    chart_row("A1", "2021-03-01", "Brazil", streams="30"),
    chart_row("A1?x=1", "2021-03-01", "Brazil", streams=None, title="Song A1"),
    chart_row("A1", "2021-04-01", "France", streams="40"),
    chart_row("A1", "2021-05-01", "Chile", streams="50"),
    chart_row("A1", "2020-12-31", "Japan", streams="999"),
    chart_row("B2", "2020-06-01", "South Korea"),
    chart_row("B2", "2021-06-01", "Japan"),
    chart_row("C3", "2021-07-01", "KOREA"),
    chart_row("D4", "2021-13-45", "South Korea"),
    chart_row("", "2021-09-01", "South Korea"),
]
FEATURES = [feature_row("A1"), feature_row("B2"), feature_row("C3", liveness="n/a")]


def make_cohort(spark, charts=CHARTS, features=FEATURES, **study):
    return Cohort(
        table(spark, "charts", charts),
        table(spark, "features", features),
        Study(**study),
    )


def from_raw_inputs(cohort):
    queries = (
        questions.chart_longevity,
        questions.feature_profile,
        questions.stream_correlation,
    )
    return dict(
        zip(
            ANSWER_LAYOUTS,
            (query(cohort) for query in (*queries, questions.stream_concentration)),
        )
    )


def from_joined_table(cohort):
    return JOINED_TABLE_QUESTIONS.answer(cohort.joined_table())


def from_url_totals(cohort):
    queries = (
        view_questions.chart_longevity,
        view_questions.feature_profile,
        view_questions.stream_correlation,
    )
    results = (
        query(cohort.charts, cohort.features)
        for query in (*queries, view_questions.stream_concentration)
    )
    return dict(zip(ANSWER_LAYOUTS, results))


def from_view_rows(cohort):
    return VIEW_QUESTIONS.answer(analysis_view(cohort.charts, cohort.features))


parametrize_input_source = pytest.mark.parametrize(
    "answer", [from_raw_inputs, from_joined_table]
)


def test_cohort_keys_counts_and_joined_schema(spark):
    cohort = make_cohort(spark)
    assert_same_rows(tuples(cohort.keys()), [("A1",), ("C3",), ("D4",), ("",)])
    assert tuples(prepare_counts(cohort.charts, cohort.features)) == [(4, 8)]
    assert cohort.joined_table().schema.simpleString() == JOINED.simpleString()


@pytest.mark.parametrize(
    ("study", "tracks"), [({"year": 2020}, {"B2"}), ({"origin": "JAP"}, {"A1", "B2"})]
)
def test_study_year_and_origin_are_configurable(spark, study, tracks):
    assert {
        row["track_id"] for row in make_cohort(spark, **study).joined_table().collect()
    } == tracks


@parametrize_input_source
def test_retitled_track_is_grouped_by_title_and_uses_sample_stddev(either_mode, answer):
    results = answer(make_cohort(either_mode))
    assert tuples(results["q1"]) == [
        ("South Korea", 10.0, 2.0, 1),
        ("Brazil", 0.0, 2.0, 1),
    ]
    assert_same_rows(
        tuples(results["q4"]), [("A1", "Song A1", 5, 30.0, 250**0.5, 250**0.5 / 30)]
    )


@parametrize_input_source
def test_cohort_accepts_predefined_members(spark, answer):
    members = small_table(spark, [("B2",), ("B2",), (None,)], "track_id string")
    assert tuples(answer(replace(make_cohort(spark), members=members))["q2"]) == [
        ("Japan", 0.5, 0.5, 0.5, 1)
    ]


@pytest.mark.parametrize("answer", [from_url_totals, from_view_rows])
def test_view_matches_on_full_url_and_keeps_tracks_with_missing_features(spark, answer):
    results = answer(make_cohort(spark))
    assert tuples(results["q1"]) == [
        ("South Korea", 10.0, 2.0, 1),
        ("Japan", 4.0, 2.0, 1),
    ]
    assert ("KOREA", 0.5, 0.5, 0.5, 1) in tuples(results["q2"])
    assert_same_rows(
        tuples(results["q4"]), [("A1", "Song A1", 5, 30.0, 200**0.5, 200**0.5 / 30)]
    )


def test_url_totals_match_view_for_url_variants_malformed_dates_and_incomplete_duplicates(
    either_mode,
):
    url_suffixes = ["A1", "A1?x=1", "B2", "C3"]
    regions = ["Korea", "B", "C", "D", "E", None]
    days = [
        "2021-03-01",
        "2021-03-09",
        "2021-03-05 00:00:00",
        "2021-04-02",
        "2021-02-01",
    ]
    charts = [
        chart_row(url_suffix, day, region, title="Song", streams=str(i**2 % 977))
        for i, (url_suffix, region, day) in enumerate(
            [*product(url_suffixes, regions, days)] * 4
        )
    ]
    charts += [
        chart_row("B2", "2021/03/05", "B"),
        chart_row("C3", "2021-00-00", "C"),
        chart_row("B2?y", region="D"),
    ]
    features = [
        feature_row("A1", energy=None),
        feature_row("A1", tempo="90", valence="n/a"),
        feature_row("A1"),
    ]
    features += [
        feature_row("B2", energy="0.9", tempo="120"),
        feature_row("C3", danceability=None, valence="0.1"),
    ]
    cohort = make_cohort(either_mode, charts, features)
    for actual, expected in zip(
        from_url_totals(cohort).values(), map(tuples, from_view_rows(cohort).values())
    ):
        assert expected
        assert_same_rows(tuples(actual), expected)


def test_url_totals_avoid_join_explosion_on_hot_key(shuffling_spark):
    def replicate_rows(df):
        return df.withColumn("copy", explode(sequence(lit(1), lit(100_000)))).drop(
            "copy"
        )

    cohort = make_cohort(
        shuffling_spark,
        [chart_row(region=region) for region in ("Korea", "B", "C", "D", "E")],
    )
    results = from_url_totals(
        Cohort(replicate_rows(cohort.charts), replicate_rows(cohort.features))
    )
    assert tuple(results["q1"].first()) == ("B", 0.0, 1e10, 1)
    assert results["q2"].first()["cnt"] == results["q3"].first()["cnt"] == 10**10
    assert tuples(results["q4"]) == [("A1", "Song A1", 5, 100.0, 0.0, 0.0)]


@parametrize_input_source
def test_duplicate_catalogue_id_causes_join_fan_out(spark, answer):
    results = answer(
        make_cohort(spark, features=[feature_row("A1"), feature_row("A1", tempo="1.5")])
    )
    assert ("Chile", 0.0, 2.0, 1) in tuples(results["q1"])
    assert ("Chile", 0.5, 0.5, 1.0, 2) in tuples(results["q2"])
    assert results["q4"].first()["std_streams"] == pytest.approx((2000 / 9) ** 0.5)


@parametrize_input_source
def test_correlation_requires_over_100_rows_per_region_including_null_streams(
    spark, answer
):
    charts = [
        chart_row("A1", streams="1"),
        chart_row("B2", streams="2"),
        *[chart_row("A1", streams=None)] * 99,
    ]
    charts += [chart_row("A1", region="Japan")] * 100
    results = answer(
        make_cohort(
            spark,
            charts,
            [feature_row("A1"), feature_row("B2", energy="0.9", tempo="0.1")],
        )
    )
    assert_same_rows(
        tuples(results["q3"]), [("South Korea", None, 1.0, -1.0, None, 101)]
    )


@parametrize_input_source
def test_concentration_requires_five_regions_and_cv_is_null_for_zero_mean(
    either_mode, answer
):
    regions = ["Korea", "B", "C", "D"]
    charts = [chart_row("A1", region=region, streams="0") for region in [*regions, "E"]]
    charts += [chart_row("B2", region=region) for region in [*regions, None]]
    assert tuples(answer(make_cohort(either_mode, charts))["q4"]) == [
        ("A1", "Song A1", 5, 0.0, 0.0, None)
    ]


def test_profile_is_normalized_over_selected_regions_only(spark):
    rows = [
        ("b", 0.2, 0.5, 90.0, 7),
        ("a", 0.4, 0.5, 80.0, 7),
        ("c", 0.9, 0.9, 0.0, 7),
        (None, 0.0, 0.0, 0.0, 99),
    ]
    report = reports.normalized_profile(
        small_table(spark, rows, ANSWER_LAYOUTS["q2"]), regions=2
    )
    assert tuples(report) == [(1, "a", 1.0, None, 0.0), (2, "b", 0.0, None, 1.0)]


def test_concentration_extremes_can_overlap_and_break_ties_by_lowest_track_id(spark):
    rows = [
        (track, title, 5, 1.0, 1.0, cv)
        for track, title, cv in [("b", "B", 1.0), ("a", "A", 1.0), ("c", "C", 2.0)]
    ]
    rows += [("d", None, 5, 1.0, 1.0, 9.0), ("e", "E", 5, 0.0, 0.0, None)]
    report = reports.concentration_extremes(
        small_table(spark, rows, ANSWER_LAYOUTS["q4"]), tracks=2
    )
    expected = [
        ("concentrated", 1, "c"),
        ("concentrated", 2, "a"),
        ("even", 1, "a"),
        ("even", 2, "b"),
    ]
    assert_same_rows(tuples(report.select("type", "position", "track_id")), expected)
