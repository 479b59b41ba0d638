"""Tests for string parsers and aggregate functions. The malformed values are synthetic."""

import datetime
import math
import random
import re

import pytest
from pyspark.sql.functions import lit, timestamp_seconds, trunc

from chartreach.analyses.audio import filter_complete_features, is_complete
from chartreach.functions import dates, parsing, statistics, text
from chartreach.sources.tables import small_table
from chartreach.study import Study
from tests import brute_force
from tests.helpers import feature_row, table, tuples

MARCH_5 = datetime.date(2021, 3, 5)
INVALID_DATES = [
    "2021-13-45",
    "2021-02-30",
    "2021-03",
    "2021",
    "0000-01-01",
    " 2021-03-05",
    "2021-03-05\n",
    "unknown",
]
LENIENT_DATES = ["2021/03/05", "2021-3-5", "2021-03-05 23:59:59"]

PARSER_CASES = {
    parsing.extract_track_id: {
        "https://music.example/track/Ab9?from=share": "Ab9",
        "/track//track/X1/track/Y2": "X1",
        "/track/aé": "a",
        "/track/a_b": "a",
        "/album/Z9": "",
    },
    parsing.extract_artist_ids: {
        "['b2', 'a1', 'b2']": ["a1", "b2"],
        "[]": [],
        "['no id', \"c3\"]": [],
    },
    parsing.parse_date: {
        "2021-03-05": MARCH_5,
        **dict.fromkeys(INVALID_DATES + LENIENT_DATES),
    },
    parsing.parse_loose_date: {
        **dict.fromkeys(["2021-03-05", *LENIENT_DATES], MARCH_5),
        **dict.fromkeys(
            [*INVALID_DATES, "2021-03/05", "2021-03-05 24:00:00", "2021-03-05T00:00:00"]
        ),
    },
    parsing.parse_streams: {
        **{
            "123.0": 123,
            " +5 ": 5,
            "1873.7": 1873,
            "-1.9": -1,
            "7.": 7,
            "9007199254740993.0": 2**53 + 1,
        },
        **dict.fromkeys(
            ["n/a", "12,480", "2.4e4", "9" * 20, ".5", "5\n", "1.2.3", "٣"]
        ),
    },
    parsing.parse_rank: {
        "12.0": 12,
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "-": None,
    },
    parsing.parse_decimal: {
        **{" 0.25 ": 0.25, "3.2e-05": 3.2e-05, "-.5": -0.5, "+7.": 7.0},
        **dict.fromkeys(
            ["NaN", "Infinity", "1e999", "0,5", "1d", "0x1p3", "1\t", "1e", "."]
        ),
    },
}


def evaluate_column(spark, values, column):
    return dict(
        tuples(small_table(spark, zip(values), "value string").select("value", column))
    )


@pytest.mark.parametrize("reading", PARSER_CASES, ids=lambda parser: parser.__name__)
def test_parser_returns_expected_values(either_mode, reading):
    expected = {**PARSER_CASES[reading], None: None}
    assert evaluate_column(either_mode, expected, reading("value")) == expected


def test_decimal_parser_and_completeness_checks_use_same_grammar(either_mode):
    rng = random.Random(3)
    samples = {
        "".join(rng.choices("0199..eE+- d", k=rng.randint(1, 6))) for _ in range(3000)
    }
    pattern = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
    expected = {
        value: float(value)
        for value in samples
        if pattern.fullmatch(value) and math.isfinite(float(value))
    }
    assert evaluate_column(either_mode, samples, parsing.parse_decimal("value")) == {
        **dict.fromkeys(samples),
        **expected,
    }

    features_df = table(
        either_mode, "features", (feature_row(value, tempo=value) for value in samples)
    )
    assert (
        dict(tuples(filter_complete_features(features_df).select("track_id", "tempo")))
        == expected
    )
    assert dict(tuples(features_df.select("id", is_complete()))) == {
        value: value in expected for value in samples
    }


def test_origin_match_is_literal_and_case_insensitive(spark):
    expected = {" CÔTE D'IVOIRE (A.) ": True, "côte d'ivoire (ab)": False, None: None}
    assert (
        evaluate_column(
            spark, expected, Study(origin="Côte d'Ivoire (a.)").in_origin("value")
        )
        == expected
    )


@pytest.mark.parametrize("parameters", [{"year": 21}, {"origin": " "}])
def test_study_rejects_invalid_year_or_blank_origin(parameters):
    with pytest.raises(ValueError):
        Study(**parameters)


def test_truncate_label_counts_code_points(spark):
    expected = {"🌙🌙🌙🌙": "🌙🌙🌙", " a": " a", None: "Unk"}
    assert evaluate_column(spark, expected, text.truncate_label("value", 3)) == expected


def test_row_fingerprint_distinguishes_null_positions(spark):
    df = small_table(
        spark, [("x", None), (None, "x"), ("x", ""), ("x", None)], "a string, b string"
    )
    assert df.select(text.row_fingerprint(["a", "b"])).distinct().count() == 3


def test_constant_groups_have_exact_statistics_and_null_correlation(either_mode):
    df = either_mode.range(0, 1000, 1, 7).withColumn("x", lit(0.1))
    aggregates = (
        statistics.mean("x"),
        statistics.weighted_mean("x", "id"),
        statistics.deviation("x"),
    )
    assert tuples(df.agg(*aggregates, statistics.correlation("id", "x"))) == [
        (0.1, 0.1, 0.0, None)
    ]


def test_correlation_uses_only_complete_pairs(either_mode):
    df = small_table(
        either_mode,
        [(1.0, 6.0), (2.0, 4.0), (9.0, None), (None, 9.0)],
        "x double, y double",
    )
    assert df.agg(statistics.correlation("x", "y")).first()[0] == pytest.approx(-1.0)


@pytest.mark.parametrize("arguments", [(0.3, 1, 5), (2.5, 4, 30), (1.2, 70, 9000)])
def test_f_distribution_tail(spark, arguments):
    p_value = (
        spark.range(1).select(statistics.f_upper_tail(*map(lit, arguments))).first()[0]
    )
    assert p_value == pytest.approx(brute_force.f_upper_tail(*arguments), rel=1e-6)


def test_day_bitmask_round_trips(spark):
    days = [datetime.date(2021, 1, day) for day in (1, 2, 17, 31)]
    by_month = small_table(spark, zip(days * 2), "day date").groupBy(
        trunc("day", "month").alias("month")
    )
    encoded_df = by_month.agg(
        dates.encode_day_bitmask("day").alias("bits"),
        dates.count_distinct_days_in_month("day").alias("count"),
    )
    assert tuples(
        encoded_df.select(dates.decode_day_bitmask("month", "bits"), "count")
    ) == [(days, 4)]


def test_utc_date_ignores_session_time_zone(spark):
    df = small_table(spark, [(-1,), (86_399,)], "seconds long").select(
        timestamp_seconds("seconds").alias("at")
    )
    assert tuples(df.select(dates.utc_date("at"))) == [
        (datetime.date(1969, 12, 31),),
        (datetime.date(1970, 1, 1),),
    ]
