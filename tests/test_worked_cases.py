"""Tests for the follow-up analyses, using small inputs and hand-calculated expected results."""

import datetime
import math

from pyspark.sql.functions import col, concat, explode, lit, sequence

from chartreach import Cohort
from chartreach.analyses import (
    consumption,
    credits,
    inference,
    longevity,
    positions,
    revisions,
)
from chartreach.plans.artists import store_artist_tables
from chartreach.sources.tables import small_table
from tests.helpers import assert_same_rows, chart_row, feature_row, table, tuples


def make_march_date(day):
    return datetime.date(2021, 3, day)


def make_chart_entry(track, day, region="South Korea", **overrides):
    return chart_row(track, str(make_march_date(day)), region, **overrides)


def make_update_message(update_id, day, row):
    received_at = datetime.datetime(2021, 3, day, 23, 30, tzinfo=datetime.timezone.utc)
    return {"update_id": update_id, "received_at": received_at, **row}


def test_reexport_counts_added_removed_revised_and_unchanged_rows(spark):
    old_rows = [
        make_chart_entry("Kept", 1),
        make_chart_entry("Gone", 1, streams="30"),
        make_chart_entry("Revised", 1),
        chart_row(day="2021-04-01"),
    ]
    new_rows = [
        chart_row("Kept", "2021/3/1"),
        make_chart_entry("Revised", 1, streams="105"),
        make_chart_entry("New", 2, streams="7"),
    ]
    changes = revisions.compute_reexport_changes(
        table(spark, "charts", old_rows), table(spark, "charts", new_rows)
    )
    assert tuples(changes) == [("2021-03", "South Korea", 1, 1, 1, 1, 7 - 30 + 5)]


def test_feature_drift_uses_latest_complete_update_per_track(spark):
    features = table(
        spark, "features", [feature_row(track, tempo="100") for track in "ABC"]
    )
    measurements = [
        ("A", "500"),
        ("A", "110"),
        ("A", "n/a"),
        ("B", "96"),
        ("C", "100"),
        ("Unknown", "1"),
    ]
    updates = [
        make_update_message(update_id, 1, feature_row(track, tempo=tempo))
        for update_id, (track, tempo) in enumerate(measurements)
    ]
    drift = revisions.compute_feature_drift(
        features, table(spark, "feature_updates", updates)
    )
    assert_same_rows(
        tuples(drift.where("changed_tracks > 0")), [("tempo", 3, 2, 2.0, 14 / 3, 10.0)]
    )


def test_variance_is_decomposed_between_and_within_countries(spark):
    # The country means (70 and 130) are 30 from the grand mean, and each daily value is 40 from its country's mean.
    streams_by_region = {"South Korea": (30, 110), "Peru": (90, 170), "Global": (9999,)}
    charts = [
        make_chart_entry("A1", 1, region, streams=str(count))
        for region, counts in streams_by_region.items()
        for count in counts
    ]
    cohort = Cohort(
        table(spark, "charts", charts), table(spark, "features", [feature_row()])
    )
    assert_same_rows(
        tuples(consumption.decompose_stream_variance(cohort, min_regions=2)),
        [("A1", 2, 0.3, 0.4, 0.36)],
    )


def test_region_with_single_long_span_does_not_rank_first(spark):
    days_by_region = {"Lucky": [40], "Solid": [20, 40, 30, 30], "Brief": [0, 0, 0]}
    spans = small_table(
        spark,
        (
            (region, days)
            for region in days_by_region
            for days in days_by_region[region]
        ),
        "region string, chart_days int",
    )
    # The mean of all eight spans is 20.
    expected = [
        ("Solid", 4, 30.0, math.sqrt(200 / 3) / 2, 25.0),
        ("Lucky", 1, 40.0, None, 24.0),
    ]
    ranking = tuples(inference.compute_longevity_confidence(spans, prior_spans=4))
    assert [row[0] for row in ranking] == ["Solid", "Lucky", "Brief"]
    assert_same_rows(ranking, [*expected, ("Brief", 3, 0.0, 0.0, 80 / 7)])


def test_spans_are_grouped_by_release_age(spark):
    release_years = {"A": "2021", "B": "2022", "C": "2020", "D": "1999", "E": "0"}
    charts = [
        make_chart_entry(track, day)
        for span, track in enumerate(release_years, 1)
        for day in (1, 1 + span)
    ]
    catalogue = [
        feature_row(track, song_year=year) for track, year in release_years.items()
    ]
    cohort = Cohort(table(spark, "charts", charts), table(spark, "features", catalogue))
    longevity_by_age = longevity.compute_longevity_by_release_age(cohort)
    expected = [
        ("new", 1.5, 2.0, 2),
        ("last_year", 3.0, 2.0, 1),
        ("older", 4.0, 2.0, 1),
        ("unknown", 5.0, 2.0, 1),
    ]
    assert_same_rows(tuples(longevity_by_age.drop("region")), expected)


def test_rerelease_extends_song_chart_span(spark):
    hit_rows = [
        make_chart_entry("Old", 1),
        make_chart_entry("Old", 2, "Peru"),
        make_chart_entry("New", 12, "Peru"),
        make_chart_entry("New", 22, "Peru"),
    ]
    other_rows = [
        make_chart_entry("Foreign", 1, "Peru"),
        make_chart_entry("Foreign", 5, "Peru"),
    ]
    charts = table(
        spark, "charts", [*({**row, "title": "Hit"} for row in hit_rows), *other_rows]
    )
    assert tuples(
        longevity.compute_song_longevity(charts, credits.song_version_groups(charts))
    ) == [("Peru", 20.0, 3.0, 1, 1)]


def test_peak_is_first_day_at_best_rank(spark):
    ranks = {
        "South Korea": {1: "9", 4: "2", 6: "2", 7: "0"},
        "Peru": {9: "50", 14: "40", 15: "41"},
    }
    charts = [
        make_chart_entry("A1", day, region, chart_rank=rank)
        for region in ranks
        for day, rank in ranks[region].items()
    ]
    peaks = positions.find_cohort_chart_peaks(
        table(spark, "charts", [*charts, make_chart_entry("Foreign", 1, "Peru")])
    )
    assert_same_rows(
        tuples(peaks),
        [
            ("A1", "South Korea", 2, make_march_date(4), 3, 0),
            ("A1", "Peru", 40, make_march_date(14), 5, 10),
        ],
    )


def test_conversion_counts_only_tracks_on_viral_chart_first(spark):
    viral_days = {"A": 1, "B": 1, "C": 1, "D": 1, "Tie": 5, "Late": 9}
    top_days = {"A": 3, "B": 7, "Tie": 5, "Late": 2, "Top": 1}
    days_by_chart = {"viral50": viral_days, "top200": top_days}
    charts = [
        make_chart_entry(track, day, chart=name)
        for name, days in days_by_chart.items()
        for track, day in days.items()
    ]
    assert tuples(
        positions.compute_viral_conversion(table(spark, "charts", charts))
    ) == [("South Korea", 4, 2, 0.5, 4.0)]


def test_rank_stream_fit_recovers_exact_power_law(spark):
    streams_by_rank = {"1": "1200", "4": "600", "9": "400", "0": "5", "2": "0"}
    charts = table(
        spark,
        "charts",
        [
            chart_row(chart_rank=rank, streams=count)
            for rank, count in streams_by_rank.items()
        ],
    )
    expected = [("South Korea", "top200", 2021, 3, 1200.0, -0.5, 1.0)]
    assert_same_rows(
        tuples(positions.fit_rank_stream_curve(charts, min_rows=3)), expected
    )


def test_revision_history_records_daily_updates_and_inserts(spark):
    charts = table(
        spark,
        "charts",
        [
            make_chart_entry("A", 1),
            make_chart_entry("A", 1),
            make_chart_entry(None, 2, streams="5"),
        ],
    )
    changes = [
        (10, make_chart_entry("A", 1, streams="1")),
        (10, make_chart_entry("A", 1, streams="30")),
        (12, make_chart_entry("B", 3, streams="7")),
    ]
    updates = [
        make_update_message(update_id, *change)
        for update_id, change in enumerate(
            [*changes, (12, make_chart_entry("A", 1, streams=None))]
        )
    ]
    history = revisions.build_revision_history(
        charts, table(spark, "chart_updates", updates * 2)
    ).drop("region", "ym")
    assert_same_rows(
        tuples(history),
        [(make_march_date(10), 2, 2, 35, -170), (make_march_date(12), 2, 3, 12, -23)],
    )


def test_artists_get_most_frequent_name_from_aligned_id_and_name_lists(spark, tmp_path):
    artist_lists = [
        ("T1", "['b', 'a', 'b']", """["O'Neil, Jr", 'Ann']"""),
        ("T1", "['a']", "['Zoe']"),
        ("T2", "['a']", "['Zoe']"),
        ("T3", "['c', 'b']", "['Only one']"),
        (None, "['a']", "['Ann']"),
    ]
    rows = [
        feature_row(track, artist_ids=ids, artists=names)
        for track, ids, names in artist_lists
    ]
    track_artists = store_artist_tables(table(spark, "features", rows), str(tmp_path))
    artist_b_rows = [("T1", "b", 1, "O'Neil, Jr", 2), ("T3", "b", 2, "O'Neil, Jr", 2)]
    artist_a_rows = [("T1", "a", 1, "Zoe", 2), ("T2", "a", 1, "Zoe", 2)]
    assert_same_rows(
        tuples(track_artists), [*artist_a_rows, *artist_b_rows, ("T3", "c", 1, None, 1)]
    )
    assert spark.read.parquet(str(tmp_path / "artists")).count() == 3


def test_missing_track_matches_most_similar_title_by_same_artists(spark):
    titles = {
        "Near": "🌙ÉCHO",
        "Tied": "🌙écha",
        "Half": "🌙éc",
        "Far": "other",
        "Charted": "x",
    }
    catalogue = [
        feature_row(track, name=title, artists="['Ann', 'Bo']")
        for track, title in titles.items()
    ]
    catalogue += [
        feature_row("Solo", name="🌙échos", artists="['Ann']"),
        feature_row("Lost", name="🌙échos", tempo=None),
    ]
    catalogue += [feature_row("Tied", name="🌙échoz", artists="['Ann', 'Bo']")]
    charts = [
        chart_row(track, title=" 🌙Échos", artist="ANN, Bo ")
        for track in ("Lost", "Lost", "Charted")
    ]
    charts += [chart_row("Untitled", title=None, artist="Ann, Bo")]
    matches = credits.match_lost_tracks(
        table(spark, "charts", charts), table(spark, "features", catalogue)
    )
    assert_same_rows(
        tuples(matches), [("Lost", 3, "Near", 5 / 6), ("Untitled", 0, None, None)]
    )


def test_fuzzy_match_counts_duplicate_titles_without_join_explosion(spark):
    def replicate_with_suffix(df, column):
        copies = df.withColumn("number", explode(sequence(lit(1), lit(100_000))))
        return copies.withColumn(
            column, concat(column, col("number").cast("string"))
        ).drop("number")

    catalogue = table(
        spark, "features", [feature_row("Known", name="Intro", artists="['Someone']")]
    )
    charts = table(spark, "charts", [chart_row("Lost", title="Outro")])
    matches = credits.match_lost_tracks(
        replicate_with_suffix(charts, "url"), replicate_with_suffix(catalogue, "id")
    )
    match_counts = matches.groupBy("candidates", "matched_id", "similarity").count()
    assert_same_rows(tuples(match_counts), [(100_000, "Known1", 0.6, 100_000)])
