"""Clustering queries have no unique correct result, so these tests check invariants of any good clustering."""

import csv
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest

from chartreach.plans.clustering import publish_styles
from chartreach.queries.inputs import folder_with_joined_table
from chartreach.schemas import AUDIO_VALUES, STYLE_VALUES
from tests.helpers import assert_same_rows, group_rows, tuples

STYLE_NAMES = ["Dance/Upbeat", "Ballad/Calm", "Pop/Mid", "R&B/Groove"]


def build_style_matrix(rows):
    return np.array([[row[name] for name in STYLE_VALUES] for row in rows]).reshape(
        -1, len(STYLE_VALUES)
    )


def scale_by_std(points, training_points):
    """Divide each feature by its standard deviation in `training_points`, returning 0 where it is constant."""
    stddevs = training_points.std(axis=0, ddof=min(1, len(training_points) - 1))
    return np.divide(
        points,
        stddevs,
        out=np.zeros_like(points),
        where=np.ptp(training_points, axis=0) > 0,
    )


def compute_distances(points, centroids):
    return np.linalg.norm(points[:, None] - np.array(centroids)[None], axis=2)


def assert_good_clustering(rows):
    if not rows:
        return
    points, labels = build_style_matrix(rows), np.array(
        [row["cluster"] for row in rows]
    )
    points = scale_by_std(points, points)
    assert set(labels) == set(range(min(4, len(np.unique(points, axis=0)))))
    centroids = [points[labels == label].mean(axis=0) for label in sorted(set(labels))]
    assert (
        compute_distances(points, centroids).argmin(axis=1) == labels
    ).mean() >= 0.95


def get_cluster_assignments(dataset):
    return {row["track_id"]: row["cluster"] for row in dataset.result("style_clusters")}


def group_by_cluster_and_region(rows, assignments):
    return group_rows(
        ({**row, "cluster": assignments[row["track_id"]]} for row in rows),
        "cluster",
        "region",
    ).items()


def aggregate_streams_by_cluster_and_region(rows, assignments):
    for key, group in group_by_cluster_and_region(rows, assignments):
        streams = [row["streams"] for row in group if row["streams"] is not None]
        yield *key, sum(streams) if streams else None


@pytest.mark.queries("style_clusters")
def test_style_clusters_assign_each_joined_track_once(dataset):
    rows = dataset.result("style_clusters")
    columns = ["track_id", *STYLE_VALUES]
    row_sets = rows, dataset.stated("joined_tracks")
    assert_same_rows(
        *([[row[name] for name in columns] for row in row_set] for row_set in row_sets)
    )
    assert_good_clustering(rows)


@pytest.mark.queries("style_clusters", "cluster_summary")
def test_cluster_summary_matches_style_clusters(dataset):
    clusters = group_rows(dataset.result("style_clusters"), "cluster")
    expected = [
        (cluster, *build_style_matrix(rows).mean(axis=0)[:4].tolist(), len(rows))
        for cluster, rows in clusters.items()
    ]
    assert_same_rows(dataset.result("cluster_summary"), expected)
    assert [row["cluster"] for row in dataset.result("cluster_summary")] == sorted(
        clusters
    )


@pytest.mark.queries(
    "style_clusters", "cluster_region_streams", "cluster_region_one_row"
)
@pytest.mark.parametrize(
    ("name", "source"),
    [
        ("cluster_region_streams", "prepare_joined_table"),
        ("cluster_region_one_row", "one_row_per_track"),
    ],
)
def test_regional_streams_are_summed_by_assigned_cluster(dataset, name, source):
    rows = dataset.result(name)
    assert_same_rows(
        rows,
        aggregate_streams_by_cluster_and_region(
            dataset.stated(source), get_cluster_assignments(dataset)
        ),
    )
    sort_keys = [
        (row["cluster"], row["total_streams"] is None, -(row["total_streams"] or 0))
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.queries("style_clusters", "region_style_affinity")
def test_affinity_is_ratio_of_country_share_to_overall_share(dataset):
    streamed_rows = [
        row
        for row in dataset.stated("prepare_joined_table")
        if row["region"] and (row["streams"] or 0) > 0
    ]
    country_rows = [
        row for row in streamed_rows if row["region"].strip(" ").lower() != "global"
    ]
    totals = list(
        aggregate_streams_by_cluster_and_region(
            country_rows, get_cluster_assignments(dataset)
        )
    )
    expected = []
    for cluster, region, streams in totals:
        share = streams / sum(row[2] for row in totals if row[1] == region)
        overall_share = sum(row[2] for row in totals if row[0] == cluster) / sum(
            row[2] for row in totals
        )
        expected.append((region, cluster, streams, share, share / overall_share))
    assert_same_rows(dataset.result("region_style_affinity"), expected)


@pytest.mark.queries("style_clusters", "longevity_by_style")
def test_longevity_by_style_averages_spans_per_cluster_and_region(dataset):
    expected = []
    for key, spans in group_by_cluster_and_region(
        dataset.stated("chart_spans"), get_cluster_assignments(dataset)
    ):
        days = [span["chart_days"] for span in spans if span["chart_days"] is not None]
        entries = [span["chart_entries"] for span in spans]
        expected.append(
            (*key, fmean(days) if days else None, fmean(entries), len(spans))
        )
    assert_same_rows(dataset.result("longevity_by_style"), expected)


@pytest.mark.queries("cluster_summary", "cluster_profile_report")
def test_profile_report_names_clusters_and_scales_tempo(dataset):
    summary = [tuple(row.values()) for row in dataset.result("cluster_summary")]
    max_tempo = max((row[3] for row in summary), default=None)
    expected = [
        (
            cluster,
            STYLE_NAMES[cluster],
            danceability,
            energy,
            tempo / max_tempo,
            valence,
            count,
        )
        for cluster, danceability, energy, tempo, valence, count in summary
    ]
    assert_same_rows(dataset.result("cluster_profile_report"), expected)


@pytest.mark.queries("cluster_count_sweep")
def test_sweep_reports_correct_costs_for_converged_models(dataset):
    points = np.array([row["scaled_values"] for row in dataset.stated("track_vectors")])
    models = group_rows(dataset.result("cluster_count_sweep"), "k")
    assert list(models) == [k for k in range(2, 9) if k <= len(points)]
    for k, rows in models.items():
        assert [row["cluster"] for row in rows] == list(range(k))
        distances = compute_distances(points, [row["centre"] for row in rows])
        cluster_masks = [distances.argmin(axis=1) == cluster for cluster in range(k)]
        assert [row["track_count"] for row in rows] == [
            mask.sum() for mask in cluster_masks
        ]
        costs = [(distances[mask].min(axis=1) ** 2).sum() for mask in cluster_masks]
        assert [row["cost"] for row in rows] == pytest.approx(costs)
        assert sum(
            points[mask].var(axis=0).sum() * mask.sum() for mask in cluster_masks
        ) >= 0.98 * sum(costs)


@pytest.mark.queries("style_clusters", "score_catalog_styles")
def test_catalogue_is_scored_with_cohort_model(dataset):
    rows = dataset.result("score_catalog_styles")
    assignments = get_cluster_assignments(dataset)
    vectors = {
        row["track_id"]: row["scaled_values"] for row in dataset.stated("scaled_tracks")
    }
    assert sorted(row["track_id"] for row in rows) == sorted(vectors)
    assert {
        row["track_id"]: row["cluster"] for row in rows if row["in_cohort"]
    } == assignments
    if rows:
        cluster_ids = sorted(set(assignments.values()))
        centroids = [
            np.mean(
                [vectors[track] for track in assignments if assignments[track] == i],
                axis=0,
            )
            for i in cluster_ids
        ]
        distances = compute_distances(
            np.array([vectors[row["track_id"]] for row in rows]), centroids
        )
        assert (
            distances.argmin(axis=1) == [row["cluster"] for row in rows]
        ).mean() >= 0.95
        assert [row["distance"] for row in rows] == pytest.approx(
            distances.min(axis=1), abs=0.1
        )


@pytest.mark.queries("style_clusters", "streaming_style_scoring")
def test_streaming_scoring_uses_latest_complete_update_per_track(dataset):
    rows = dataset.result("streaming_style_scoring")
    training_rows = dataset.result("style_clusters")
    if not training_rows:
        assert rows == []
        return
    latest = {
        row["id"]: row
        for row in dataset.stated("merge_feature_updates")
        if row["update_id"] is not None
    }
    assert {row["track_id"]: row["update_id"] for row in rows} == {
        id: row["update_id"] for id, row in latest.items()
    }
    if rows:
        training_points = build_style_matrix(training_rows)
        clusters = sorted(group_rows(training_rows, "cluster").items())
        centroids = [
            scale_by_std(build_style_matrix(members), training_points).mean(axis=0)
            for _, members in clusters
        ]
        points = build_style_matrix(latest[row["track_id"]] for row in rows).astype(
            float
        )
        distances = compute_distances(scale_by_std(points, training_points), centroids)
        assert (
            distances.argmin(axis=1) == [row["cluster"] for row in rows]
        ).mean() >= 0.95
        assert [row["distance"] for row in rows] == pytest.approx(
            distances.min(axis=1), abs=0.1
        )


@pytest.mark.queries("region_taste_clusters")
def test_regions_are_clustered_by_mean_audio_features(dataset):
    regions = group_rows(dataset.stated("prepare_joined_table"), "region")
    eligible_regions = {
        region: rows
        for region, rows in regions.items()
        if region is not None and len(rows) > 100
    }
    rows = dataset.result("region_taste_clusters")
    expected = [
        (region, *build_style_matrix(group).mean(axis=0).tolist())
        for region, group in eligible_regions.items()
    ]
    assert_same_rows([tuple(row.values())[:-1] for row in rows], expected)
    assert_good_clustering(rows)


@pytest.mark.queries("audio_principal_components")
def test_principal_components_match_svd(dataset):
    audio = np.array([row["audio"] for row in dataset.stated("catalogue_tracks")])
    expected = []
    if len(audio) and np.ptp(audio, axis=0).any():
        _, singular_values, axes = np.linalg.svd(
            (audio - audio.mean(axis=0)) / audio.std(axis=0), full_matrices=False
        )
        for component, (axis, variance_ratio) in enumerate(
            zip(axes[:3], singular_values**2 / (singular_values**2).sum()), start=1
        ):
            loadings = axis if axis.max() > -axis.min() else -axis
            expected += [
                (component, name, loading, float(variance_ratio))
                for name, loading in zip(AUDIO_VALUES, loadings.tolist())
            ]
    assert_same_rows(dataset.result("audio_principal_components"), expected)


def test_published_cluster_region_streams_sum_all_joined_rows(spark, messy):
    folder = folder_with_joined_table(spark, messy.folder)
    assignments = dict(
        tuples(publish_styles(spark, folder).select("track_id", "cluster"))
    )
    plays = [
        {**row, "cluster": assignments[row["track_id"]]}
        for row in messy.stated("joined_plays")
    ]
    expected = []
    for (cluster, region), rows in group_rows(plays, "cluster", "region").items():
        streams = [row["streams"] for row in rows if row["streams"] is not None]
        expected.append(
            (str(cluster), region or "", str(sum(streams)) if streams else "")
        )

    published = []
    for path in Path(
        folder.result("cluster_region_streams").removeprefix("file:")
    ).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            published += [
                (row["cluster"], row["region"], row["total_streams"])
                for row in csv.DictReader(csv_file)
            ]
    assert_same_rows(published, expected)
