"""Test queries that are hard to express in SQL against plain Python, and estimates against their error bounds."""

import datetime
import re
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest

from chartreach.analyses import sketches
from chartreach.analyses.prediction import region_stream_forecast
from chartreach.schemas import PROFILE_VALUES, STREAM_PREDICTORS
from tests import brute_force
from tests.helpers import assert_same_rows, chart_row, group_rows, table


def get_track_ids(rows):
    return {row["track_id"] for row in rows}


def get_rows_with_day_and_region(dataset):
    return [
        row
        for row in dataset.stated("chart_rows")
        if row["day"] and row["region"] is not None
    ]


@pytest.mark.queries("read_chart_files")
def test_read_chart_files_matches_csv_reader(dataset):
    files = dataset.table("chart_files")
    expected = [
        record
        for file in files
        for record in brute_force.parse_csv_records(file["file_id"], file["body"])
    ]
    assert_same_rows(dataset.result("read_chart_files"), expected)


@pytest.mark.queries("delivery_intake_report")
def test_intake_report_accounts_for_every_record_of_every_file(dataset):
    expected = []
    for file in dataset.table("chart_files"):
        records = brute_force.parse_csv_records(file["file_id"], file["body"])
        parsed_dates = [
            brute_force.parse_lenient_date(record[3])
            for record in records
            if record[-1]
        ]
        valid_dates = [day for day in parsed_dates if day]
        counts = (
            len(records),
            len(valid_dates),
            len(records) - len(parsed_dates),
            len(parsed_dates) - len(valid_dates),
        )
        expected.append(
            (
                file["file_id"],
                file["file_name"],
                *counts,
                min(valid_dates, default=None),
                max(valid_dates, default=None),
            )
        )
    assert_same_rows(dataset.result("delivery_intake_report"), expected)


@pytest.mark.queries("region_feature_anova")
def test_region_feature_anova_matches_reference(dataset):
    audio_by_track = {row["track_id"]: row for row in dataset.stated("joined_tracks")}
    rows_by_region = group_rows(
        (
            row
            for row in dataset.stated("prepare_joined_table")
            if row["region"] is not None
        ),
        "region",
    )
    expected = []
    for feature in PROFILE_VALUES:
        groups = [
            np.array([audio_by_track[track][feature] for track in get_track_ids(rows)])
            for rows in rows_by_region.values()
        ]
        k, n = len(groups), sum(map(len, groups))
        if k < 2 or not any(np.ptp(group) for group in groups):
            expected.append((feature, k, n, None, None, None))
            continue
        ss_total = np.concatenate(groups).var() * n
        ss_within = sum(group.var() * len(group) for group in groups)
        f_statistic = float((ss_total - ss_within) / (k - 1) / (ss_within / (n - k)))
        p_value = max(1e-9, brute_force.f_upper_tail(f_statistic, k - 1, n - k))
        expected.append(
            (feature, k, n, f_statistic, float(1 - ss_within / ss_total), p_value)
        )
    assert_same_rows(dataset.result("region_feature_anova"), expected, tolerance=1e-7)


@pytest.mark.queries("stream_regression_by_region")
def test_stream_regression_matches_numpy_least_squares(dataset):
    streamed_rows = (
        row
        for row in dataset.stated("prepare_joined_table")
        if row["region"] and (row["streams"] or 0) > 0
    )
    expected = []
    for region, rows in group_rows(streamed_rows, "region").items():
        if len(rows) <= 100 or len(get_track_ids(rows)) < 8:
            continue
        design_matrix = np.array(
            [[1.0, *(row[name] for name in STREAM_PREDICTORS)] for row in rows]
        )
        target = np.log([row["streams"] for row in rows])
        coefficients, ss_residual, rank, _ = np.linalg.lstsq(design_matrix, target)
        if rank < 5 or np.ptp(target) == 0:
            expected.append((region, len(rows), *[None] * 6))
        else:
            expected.append(
                (
                    region,
                    len(rows),
                    *coefficients.tolist(),
                    float(1 - ss_residual[0] / target.var() / len(rows)),
                )
            )
    assert_same_rows(dataset.result("stream_regression_by_region"), expected)


@pytest.mark.queries("artist_collaboration_hops")
def test_collaboration_hops_match_reference(dataset):
    credits = dataset.stated("credits")
    cohort = get_track_ids(dataset.stated("cohort_tracks")) - {None}
    artist_lists = (
        [row["artist_id"] for row in rows]
        for rows in group_rows(credits, "number").values()
    )
    sources = (row["artist_id"] for row in credits if row["track_id"] in cohort)
    adjacency = brute_force.build_adjacency(artist_lists)
    nearest = brute_force.nearest_sources(adjacency, sources)
    expected = [
        (artist, *nearest.get(artist, (None, None)), len(neighbours))
        for artist, neighbours in adjacency.items()
    ]
    assert_same_rows(dataset.result("artist_collaboration_hops"), expected)


@pytest.mark.queries("region_influence_rank")
def test_region_pagerank_matches_reference(dataset):
    arrivals = dataset.stated("arrivals")
    regions = sorted(group_rows(arrivals, "region"))
    weights = np.zeros((len(regions), len(regions)), dtype=int)
    for rows in group_rows(arrivals, "track_id").values():
        for follower, leader in permutations(rows, 2):
            if leader["day"] < follower["day"]:
                weights[
                    regions.index(follower["region"]), regions.index(leader["region"])
                ] += 1
    columns = weights.sum(axis=0), weights.sum(axis=1), brute_force.pagerank(weights)
    assert_same_rows(
        dataset.result("region_influence_rank"),
        zip(regions, *(column.tolist() for column in columns)),
    )


@pytest.mark.queries("approx_distinct_tracks")
def test_distinct_track_estimates_are_within_error_bounds(dataset):
    cube_rows = [
        {**row, "region": region, "ym": month}
        for row in dataset.stated("entries")
        for region in (row["region"], None)
        for month in (row["day"].isoformat()[:7], None)
    ]
    exact = group_rows(cube_rows, "region", "ym")
    estimates = group_rows(dataset.result("approx_distinct_tracks"), "region", "ym")
    assert estimates.keys() == exact.keys()
    for key, (row,) in estimates.items():
        assert row["entries"] == len(exact[key])
        assert row["approx_tracks"] == pytest.approx(
            len(get_track_ids(exact[key])), rel=0.05, abs=1
        )


@pytest.mark.queries("approx_stream_quantiles")
def test_stream_quantiles_are_within_rank_error_bounds(dataset):
    rows_with_streams = (
        {**row, "year": row["day"].year}
        for row in get_rows_with_day_and_region(dataset)
        if row["plays"] is not None
    )
    exact = group_rows(rows_with_streams, "region", "year")
    estimates = group_rows(
        dataset.result("approx_stream_quantiles"), "region", "chart_year"
    )
    assert estimates.keys() == exact.keys()
    for key, (row,) in estimates.items():
        values = sorted(entry["plays"] for entry in exact[key])
        assert row["row_count"] == len(values)
        for name, probability in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            ranks = [
                rank for rank, value in enumerate(values, start=1) if value == row[name]
            ]
            assert (
                min(abs(rank - probability * len(values)) for rank in ranks)
                <= 0.001 * len(values) + 1
            )


def test_sketch_error_bounds_hold_for_large_groups(spark):
    size = 300_000
    charts_df = spark.range(0, 2 * size, 1, 8).selectExpr(
        "'2021-03-01' AS chart_date",
        f"if(id < {size}, 'A', 'B') AS region",
        f"concat('/track/', if(id < {size}, id, id - {size // 2})) AS url",
        f"string(id * 7919 % {size}) AS streams",
    )
    for row in sketches.estimate_stream_quantiles(charts_df).collect():
        assert [row[name] / size for name in sketches.QUANTILES] == pytest.approx(
            [0.5, 0.9, 0.99], abs=0.001
        )
    for row in sketches.estimate_distinct_tracks(
        sketches.build_track_sketches(charts_df)
    ).collect():
        assert row["approx_tracks"] == pytest.approx(
            size if row["region"] else 1.5 * size, rel=0.05
        )
    assert sketches.estimate_region_overlap(charts_df).first()[
        "approx_jaccard"
    ] == pytest.approx(1 / 3, abs=0.05)


@pytest.mark.queries("approx_region_overlap")
def test_region_overlap_approximates_jaccard_similarity(dataset):
    expected = []
    for year, rows in group_rows(
        ({**row, "year": row["day"].year} for row in dataset.stated("entries")), "year"
    ).items():
        tracks = {
            region: get_track_ids(entries)
            for region, entries in group_rows(rows, "region").items()
        }
        for a, b in combinations(sorted(tracks), 2):
            expected.append(
                (year, a, b, len(tracks[a] & tracks[b]) / len(tracks[a] | tracks[b]))
            )
    assert_same_rows(dataset.result("approx_region_overlap"), expected, tolerance=0.05)


@pytest.mark.queries("wide_reach_classifier")
def test_classifier_labels_new_tracks_and_matches_logistic_regression(dataset):
    audio_by_track = {
        row["track_id"]: row["audio"] for row in dataset.stated("catalogue_tracks")
    }
    arrivals = group_rows(
        (
            row
            for row in dataset.stated("arrivals")
            if row["track_id"] in audio_by_track
        ),
        "track_id",
    )
    train_tracks = [
        track
        for track, rows in arrivals.items()
        if min(row["day"].year for row in rows) < 2021
    ]
    rows = dataset.result("wide_reach_classifier")
    assert {row["track_id"]: row["wide"] for row in rows} == {
        track: len(regions) >= 5
        for track, regions in arrivals.items()
        if track not in train_tracks
    }
    labels = np.array([len(arrivals[track]) >= 5 for track in train_tracks])
    if len(set(labels)) < 2:
        assert all(row["probability"] is None for row in rows)
        return
    assert all(0 <= row["probability"] <= 1 for row in rows)
    if len(train_tracks) >= 100:
        train_features = np.array([audio_by_track[track] for track in train_tracks])
        test_features = np.array([audio_by_track[row["track_id"]] for row in rows])
        expected = brute_force.logistic_probabilities(
            train_features, labels, test_features
        )
        assert [row["probability"] for row in rows] == pytest.approx(expected, abs=1e-3)


@pytest.mark.queries("region_stream_forecast")
def test_forecast_covers_december_and_stays_within_baseline_error_tolerance(dataset):
    actual = Counter()
    for row in get_rows_with_day_and_region(dataset):
        actual[row["region"], row["day"]] += max(row["plays"] or 0, 0)
    december = [datetime.date(2021, 12, day) for day in range(1, 32)]
    week = datetime.timedelta(days=7)
    regions = {
        region
        for (region, day), streams in actual.items()
        if streams and day < december[0]
    }
    expected = [
        (region, day, actual[region, day], actual[region, day - week])
        for region in regions
        for day in december
    ]

    rows = dataset.result("region_stream_forecast")
    assert_same_rows([tuple(row.values())[:-1] for row in rows], expected)
    assert all(0 <= row["forecast"] < np.inf for row in rows)
    errors = {
        name: sum(abs(row[name] - row["actual"]) for row in rows)
        for name in ("forecast", "baseline")
    }
    assert errors["forecast"] <= 1.05 * errors["baseline"]


def test_forecast_has_no_leakage_from_previous_six_days(spark):
    days = [
        datetime.date(2021, 10, 1) + datetime.timedelta(days=offset)
        for offset in range(62)
    ]

    def forecast_last_day(recent_streams):
        streams = [100 + offset * 37 % 23 for offset in range(55)] + [
            recent_streams
        ] * 7
        charts_df = table(
            spark,
            "charts",
            (chart_row(day=str(day), streams=str(n)) for day, n in zip(days, streams)),
        )
        return region_stream_forecast(charts_df, days[-1], days[-1]).first()["forecast"]

    assert forecast_last_day(1) == pytest.approx(forecast_last_day(10**9))


@pytest.mark.queries("region_track_recommendations")
def test_recommendations_are_uncharted_cohort_tracks_ranked_by_score(dataset):
    cohort = get_track_ids(dataset.stated("cohort_tracks")) - {None, ""}
    cohort_rows = (
        row
        for row in dataset.stated("chart_rows")
        if row["region"] and row["track_id"] in cohort
    )
    charted_by_region = group_rows(cohort_rows, "region")
    recommendations = group_rows(
        dataset.result("region_track_recommendations"), "region"
    )
    assert recommendations.keys() <= charted_by_region.keys()
    for region, rows in charted_by_region.items():
        uncharted, ranked = cohort - get_track_ids(rows), sorted(
            recommendations.get(region, []), key=lambda row: row["position"]
        )
        assert get_track_ids(ranked) <= uncharted
        assert [row["position"] for row in ranked] == list(
            range(1, min(10, len(uncharted)) + 1)
        )
        assert [row["score"] for row in ranked] == sorted(
            (row["score"] for row in ranked), reverse=True
        )


@pytest.mark.queries("match_lost_tracks")
def test_fuzzy_track_matching_agrees_with_pairwise_comparison(dataset):
    def normalize_text(text):
        return (text or "").strip(" ").lower()

    def normalize_credit(row):
        return normalize_text(
            ", ".join(
                name[1:-1]
                for name in re.findall("'[^']*'|\"[^\"]*\"", row["artists"] or "")
            )
        )

    valid_rows = [
        row
        for row in dataset.stated("feature_rows")
        if row["id"] is not None and row["has_audio"]
    ]
    by_credit = group_rows(
        ({**row, "credit": normalize_credit(row)} for row in valid_rows), "credit"
    )
    by_id = group_rows(valid_rows, "id")
    expected = []
    for track, rows in group_rows(dataset.stated("chart_rows"), "track_id").items():
        if track and track not in by_id:
            pairs = [
                (
                    brute_force.edit_distance(title, name) / max(len(title), len(name)),
                    candidate["id"],
                )
                for title, artist in {
                    (normalize_text(row["title"]), normalize_text(row["artist"]))
                    for row in rows
                }
                for candidate in by_credit.get(artist, [])
                if title and artist and (name := normalize_text(candidate["name"]))
            ]
            matches = sorted(pair for pair in pairs if pair[0] <= 0.5)
            best_match = (matches[0][1], 1 - matches[0][0]) if matches else (None, None)
            expected.append(
                (track, len({candidate_id for _, candidate_id in matches}), *best_match)
            )
    assert_same_rows(dataset.result("match_lost_tracks"), expected)


@pytest.mark.queries("track_market_lift")
def test_market_lift_matches_fixed_effects_regression(dataset):
    streamed_rows = [
        row
        for row in get_rows_with_day_and_region(dataset)
        if row["in_year"] and row["track_id"] and (row["plays"] or 0) > 0
    ]
    groups = group_rows(
        (row for row in streamed_rows if row["region"].strip(" ").lower() != "global"),
        "track_id",
        "region",
    )
    means = np.array(
        [np.mean([float(row["plays"]) for row in rows]) for rows in groups.values()]
    )
    tracks, regions = ({key[index] for key in groups} for index in (0, 1))
    indicators = [
        [track == name for name in tracks] + [region == name for name in regions]
        for track, region in groups
    ]
    design_matrix = np.array(indicators, float).reshape(
        len(groups), len(tracks) + len(regions)
    )
    fitted = np.exp(design_matrix @ np.linalg.lstsq(design_matrix, np.log(means))[0])

    cohort = get_track_ids(dataset.stated("cohort_tracks"))
    expected = [
        (*key, key[0] in cohort, mean, fit, mean / fit)
        for key, mean, fit in zip(groups, means, fitted)
    ]
    assert_same_rows(dataset.result("track_market_lift"), expected)
