"""Tests for batch job output, idempotency, out-of-order updates and recovery from interruptions."""

import csv
import datetime
import math
from collections import Counter
from itertools import starmap
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, size

from chartreach import Cohort, Study
from chartreach.plans import maintenance, merging
from chartreach.plans.answers import register_analysis_view, publish_answers
from chartreach.plans.layout import StudyFolder
from chartreach.plans.maintenance import (
    ChartStore,
    MaintainedStudy,
    Publication,
    republish,
)
from chartreach.plans.merging import CHART_RULES, FEATURE_RULES, UpsertTable
from chartreach.plans.preparation import store_joined_table
from chartreach.plans.validation import validate_raw_tables
from chartreach.queries.inputs import folder_with_csv_exports
from chartreach.sources.filesystem import InputError
from chartreach.sources.tables import load_table, table_path
from tests.helpers import (
    assert_same_rows,
    chart_row,
    feature_row,
    get_data_file_mtimes,
    records,
    stopping_at,
    table,
    tuples,
)


def message(update_id, row):
    return {
        "update_id": update_id,
        "received_at": datetime.datetime(2022, 1, 1, tzinfo=datetime.timezone.utc),
        **row,
    }


@pytest.mark.parametrize(
    ("kind", "rules"), [("chart", CHART_RULES), ("feature", FEATURE_RULES)]
)
@pytest.mark.parametrize("share", [0, math.inf], ids=["folded in", "left as changes"])
def test_merge_handles_partial_interrupted_and_replayed_feeds(
    spark, messy, tmp_path, monkeypatch, kind, rules, share
):
    monkeypatch.setattr(merging, "REWRITE_SHARE", share)
    updates_df = load_table(spark, messy.folder, f"{kind}_updates")
    target = UpsertTable(spark, str(tmp_path), rules)
    target.load(load_table(spark, messy.folder, f"{kind}s"))
    target.merge(updates_df.where("update_id % 3 > 0"))
    with stopping_at(target.stored, "append", after=bool(share)):
        target.merge(updates_df.where("update_id % 3 < 2"))
    UpsertTable(spark, str(tmp_path), rules).merge(
        updates_df.where("update_id % 3 < 2")
    )

    assert_same_rows(records(target.read()), messy.stated(f"merge_{kind}_updates"))
    processed_df = (
        rules.accepted(updates_df)
        .select(*updates_df.columns)
        .distinct()
        .unionByName(target.rejected())
    )
    assert not target.rejected().isEmpty()
    assert_same_rows(records(processed_df), records(updates_df.distinct()))


@pytest.fixture
def as_if_large(monkeypatch):
    """Treat every feed as small relative to its table, since the test tables are too small to reach that path."""
    monkeypatch.setattr(merging, "REWRITE_SHARE", math.inf)


def make_update_feeds(spark, charts=(), features=(), first_id=0):
    feeds = {"chart_updates": charts, "feature_updates": features}
    return [
        table(spark, name, starmap(message, enumerate(rows, first_id)))
        for name, rows in feeds.items()
    ]


def test_small_upsert_preserves_base_files_and_reload_resets_table(spark, tmp_path):
    seed_df = table(spark, "features", [feature_row()])
    features_df = seed_df.withColumn(
        "id", explode(expr("transform(sequence(1, 20000), number -> string(number))"))
    )
    target = UpsertTable(spark, str(tmp_path), FEATURE_RULES)
    target.load(features_df)
    base_files = set(target.read().inputFiles())
    updates = [
        feature_row(None),
        *(feature_row(str(i), tempo="99") for i in range(1, 101)),
    ]
    target.merge(make_update_feeds(spark, features=updates)[1])
    assert base_files < set(target.stored.read().inputFiles())
    assert_same_rows(
        tuples(target.read().groupBy("tempo").count()), [("99", 100), ("0.5", 19_900)]
    )

    assert target.rejected().count() == 1
    target.load(seed_df)
    assert (target.read().count(), target.rejected().count()) == (1, 0)


def test_single_row_update_rewrites_only_its_month_partition(spark, tmp_path):
    charts = [chart_row(day=f"2021-{month:02d}-05") for month in range(1, 13)]
    study = MaintainedStudy(spark, str(tmp_path))
    study.store.load(
        table(spark, "charts", charts), table(spark, "features", [feature_row()])
    )
    study.catch_up()
    original_folders = set(study.joined.folders())
    study.refresh(*make_update_feeds(spark, [chart_row(day="2021-07-05", streams="7")]))
    assert [
        folder.rpartition("=")[2]
        for folder in set(study.joined.folders()) - original_folders
    ] == ["2021-07"]
    assert_same_rows(
        tuples(study.read().groupBy("streams").count()), [(7, 1), (100, 11)]
    )


def test_studies_sharing_a_store_stay_consistent(spark, tmp_path, as_if_large):
    exports = table(spark, "charts", [chart_row(), chart_row(region="Peru")]), table(
        spark, "features", [feature_row()]
    )
    korea, peru = (
        MaintainedStudy(spark, str(tmp_path), Study(origin=origin))
        for origin in ("korea", "peru")
    )
    korea.store.load(*exports)
    korea.refresh(*make_update_feeds(spark, [chart_row(streams="1")]))
    with pytest.raises(InputError, match="holds tables already"):
        peru.store.load(*exports)

    publication = Publication(peru, str(tmp_path / "answers"))
    publication.publish()
    assert publication.is_current()
    korea.refresh(
        *make_update_feeds(spark, [chart_row(region="Peru", streams="2")], first_id=1)
    )
    assert publication.is_finished() and not publication.is_current()
    with pytest.raises(InputError, match="2021-peru is behind"):
        peru.read()
    peru.catch_up()
    for study in (korea, peru):
        assert_same_rows(
            tuples(study.read().select("region", "streams")),
            [("South Korea", 1), ("Peru", 2)],
        )
    peru.store.load(*exports, afresh=True)
    assert not korea.is_current()


def test_republish_interrupted_after_merge_still_diffs_against_previous_results(
    spark, tmp_path, as_if_large
):
    store = ChartStore(spark, str(tmp_path / "store"))
    output_dir = str(tmp_path / "answers")
    store.load(
        table(spark, "charts", [chart_row()]), table(spark, "features", [feature_row()])
    )
    feeds = make_update_feeds(
        spark, [chart_row(region="Peru")], [feature_row(tempo="99")]
    )
    with stopping_at(maintenance, "write_csv", call=6):
        republish(store, [Study()], *feeds, output_dir)
    tempo_diff_df = republish(store, [Study()], *feeds, output_dir).where(
        "measure = 'tempo'"
    )
    expected = [("South Korea", 0.5, 99.0, "kept"), ("Peru", None, 99.0, "added")]
    assert_same_rows(
        tuples(tempo_diff_df.select("region", "old_value", "new_value", "status")),
        expected,
    )


def test_refresh_adds_new_tracks_and_rewrites_only_affected_partitions(
    spark, tmp_path, as_if_large
):
    charts = [
        chart_row("Steady", "2021-01-05"),
        chart_row("Late", "2021-02-05", "Japan"),
        chart_row("Lost", "2021-03-05"),
        chart_row("Remeasured", "2021-04-31"),
    ]
    features = [
        feature_row("Steady"),
        feature_row("Late"),
        feature_row("Lost", tempo=None),
        feature_row("Remeasured"),
    ]
    study = MaintainedStudy(spark, str(tmp_path))
    study.store.load(table(spark, "charts", charts), table(spark, "features", features))
    study.catch_up()
    stored_tables = (study.joined, study.store.charts.stored)
    january_files = [
        stored_table.read(["2021-01"]).inputFiles() for stored_table in stored_tables
    ]

    feature_updates = [
        feature_row("Lost"),
        feature_row("Remeasured", tempo="99"),
        feature_row("Late", tempo="n/a"),
    ]
    feeds = (
        table(spark, "chart_updates", [message(1, chart_row("Late", "2021-05-05"))]),
        table(
            spark,
            "feature_updates",
            [message(update_id, row) for update_id, row in enumerate(feature_updates)],
        ),
    )
    with stopping_at(study.joined, "replace_partitions"):
        study.refresh(*feeds)
    for _ in range(2):
        MaintainedStudy(spark, str(tmp_path)).refresh(*feeds)
        assert_same_rows(
            tuples(
                study.joined.read().select("track_id", F.month("chart_date"), "tempo")
            ),
            [
                ("Steady", 1, 0.5),
                ("Late", 2, 0.5),
                ("Late", 5, 0.5),
                ("Lost", 3, 0.5),
                ("Remeasured", None, 99.0),
            ],
        )
    assert [
        stored_table.read(["2021-01"]).inputFiles() for stored_table in stored_tables
    ] == january_files


def test_validation_classifies_all_rows_unchanged_and_passed_rows_are_unique(
    spark, messy, tmp_path
):
    validate_raw_tables(
        spark,
        table_path(messy.folder, "charts"),
        table_path(messy.folder, "features"),
        str(tmp_path),
    )
    for name in ("charts", "features"):
        stored_df = spark.read.parquet(str(tmp_path / name))
        assert_same_rows(
            records(stored_df.drop("broken_rules", "verdict")), messy.table(name)
        )
        verdicts = tuples(
            stored_df.select("verdict", size("broken_rules") > 0).distinct()
        )
        assert_same_rows(verdicts, [("passed", False), ("quarantined", True)])
        passed_df = (
            stored_df.where("verdict = 'passed'")
            .drop("broken_rules")
            .select("id" if name == "features" else "*")
        )
        assert set(Counter(tuples(passed_df)).values()) == {1}


def test_published_results_are_sorted_across_files_and_view_is_queryable(
    shuffling_spark, messy, tmp_path
):
    folder = StudyFolder(str(tmp_path))
    cohort = Cohort(
        *(
            load_table(shuffling_spark, messy.folder, name)
            for name in ("charts", "features")
        )
    )
    counts = store_joined_table(cohort, folder.joined)
    assert_same_rows(
        [(counts.cohort_size, counts.joined_rows)], messy.stated("prepare_counts")
    )

    publish_answers(shuffling_spark, folder, view="published")
    assert (
        shuffling_spark.sql("SELECT count(*) FROM published").first()[0]
        == counts.joined_rows
    )
    part_files = sorted((tmp_path / "results" / "q4").glob("part-*"))
    cv_values = []
    for path in part_files:
        with path.open(newline="", encoding="utf-8") as file:
            cv_values += [float(row["cv"] or "-inf") for row in csv.DictReader(file)]
    assert len(part_files) > 1
    assert cv_values == sorted(cv_values, reverse=True)


def test_register_analysis_view_is_idempotent(spark, messy):
    folder = folder_with_csv_exports(spark, messy.folder)
    original_mtimes = get_data_file_mtimes(Path(folder.root.removeprefix("file:")))
    for _ in range(2):
        assert_same_rows(
            records(register_analysis_view(spark, folder)),
            messy.stated("analysis_view"),
        )
    assert original_mtimes and original_mtimes == get_data_file_mtimes(
        Path(folder.root.removeprefix("file:"))
    )
