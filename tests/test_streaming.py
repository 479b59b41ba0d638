"""Streaming jobs must not lose or duplicate records when interrupted mid-batch and resumed from a checkpoint."""

import datetime
from functools import partial, partialmethod

import pytest

from chartreach import Study
from chartreach.analyses.cohort import get_cohort_keys
from chartreach.operators.kmeans import ClusterModel, Scaler
from chartreach.schemas import PLAY_COLUMNS
from chartreach.sources.filesystem import InputError
from chartreach.sources.stored import KeyedTable, StoredTable
from chartreach.sources.tables import load_table, table_path
from chartreach.streaming.charts import (
    ChartSpans,
    MonthSplit,
    WeeklyStreams,
    WideReachAlerts,
)
from chartreach.streaming.cohort import CohortJoin, RegionStatistics
from chartreach.streaming.feeds import ChartUpsert, FeedLateness, StyleScoring
from chartreach.streaming.job import STATE_STORE_SETTING
from tests.datasets import write_part
from tests.helpers import (
    assert_same_rows,
    chart_row,
    feature_row,
    records,
    create_session_with_config,
    stopping_at,
    table,
    tuples,
)


@pytest.fixture(scope="module")
def session(spark):
    return create_session_with_config(spark, {"spark.sql.shuffle.partitions": "2"})


def stop_and_resume(make_job, data_dir, interruption=None):
    """Interrupt the job after the second of three batches is written but not checkpointed, then resume to replay it."""
    source = table_path(data_dir, make_job().source)
    with interruption or stopping_at(KeyedTable, "upsert", call=2, after=True):
        make_job().run(source, files_per_batch=1)
    return records(make_job().run(source, files_per_batch=1))


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (ChartSpans, "streaming_chart_spans"),
        (WeeklyStreams, "streaming_weekly_streams"),
        (WideReachAlerts, "streaming_wide_reach_alerts"),
        (FeedLateness, "streaming_feed_lateness"),
    ],
)
def test_job_resumes(session, messy, tmp_path, job, statement):
    assert_same_rows(
        stop_and_resume(partial(job, session, str(tmp_path)), messy.folder),
        messy.stated(statement),
    )
    assert session.conf.get(STATE_STORE_SETTING, None) is None


def test_upsert_resumes_and_versions_or_quarantines_every_message(
    session, messy, tmp_path
):
    make_job = partial(ChartUpsert, session, str(tmp_path))
    rows = stop_and_resume(make_job, messy.folder)
    assert_same_rows(rows, messy.stated("streaming_chart_upsert"))
    rejected_ids = [row["update_id"] for row in records(make_job().rejected())]
    delivered_ids = [row["update_id"] for row in messy.table("chart_updates")]
    assert sorted(rejected_ids) == sorted(
        update_id for update_id in delivered_ids if update_id in rejected_ids
    )
    assert sum(row["versions"] for row in rows) + len(set(rejected_ids)) == len(
        set(delivered_ids)
    )


def test_region_statistics_resume(shuffling_spark, messy, tmp_path):
    charts, features = (
        load_table(shuffling_spark, messy.folder, name)
        for name in ("charts", "features")
    )
    make_job = partial(
        RegionStatistics,
        shuffling_spark,
        str(tmp_path),
        features,
        get_cohort_keys(charts),
    )
    assert make_job().result().isEmpty()
    rows = stop_and_resume(
        make_job,
        messy.folder,
        stopping_at(StoredTable, "overwrite", call=2, after=True),
    )
    assert_same_rows(rows, messy.stated("streaming_region_statistics"))


@pytest.mark.parametrize(
    "after", [False, True], ids=["before members are stored", "after"]
)
def test_cohort_join_resumes(session, messy, tmp_path, after):
    features = load_table(session, messy.folder, "features")
    make_job = partial(
        CohortJoin, session, str(tmp_path), features, columns=PLAY_COLUMNS
    )
    rows = stop_and_resume(
        make_job, messy.folder, stopping_at(StoredTable, "append", call=6, after=after)
    )
    assert_same_rows(rows, messy.stated("streaming_cohort_join"))


def test_style_scoring_resumes(session, messy, tmp_path):
    ClusterModel(Scaler(("tempo",), (10.0,)), ((20.0,), (6.0,))).save(
        session, str(tmp_path / "model")
    )
    rows = stop_and_resume(
        partial(StyleScoring, session, str(tmp_path), str(tmp_path / "model")),
        messy.folder,
    )
    expected = []
    for row in messy.stated("merge_feature_updates"):
        if row["update_id"] is not None:
            distance, cluster = min(
                (abs(float(row["tempo"]) / 10 - centroid), i)
                for i, centroid in enumerate((20, 6))
            )
            expected.append((row["id"], row["update_id"], cluster, distance))
    assert_same_rows(rows, expected)


def test_month_split_processes_only_new_files_and_ignores_uncommitted_output(
    session, messy, tmp_path
):
    source = tmp_path / "arrivals.parquet"
    charts = messy.table("charts")
    write_part(source / "first.parquet", "charts", charts[:1000])
    MonthSplit(session, str(tmp_path)).run(str(source))
    committed_file = next((tmp_path / "months").rglob("part-*"))
    committed_file.with_name("part-unfinished.csv").write_bytes(
        committed_file.read_bytes()
    )

    write_part(source / "second.parquet", "charts", charts[1000:])
    months = MonthSplit(session, str(tmp_path)).run(str(source))
    assert_same_rows(records(months), messy.stated("streaming_month_split"))


def test_alert_fires_on_fifth_region_and_is_updated_by_late_data(session, tmp_path):
    source = tmp_path / "arrivals.parquet"
    job = WideReachAlerts(session, str(tmp_path))

    def ingest_and_get_alerts(**entry_days):
        rows = [
            chart_row(day=f"2021-03-{day:02d}", region=region)
            for region, day in entry_days.items()
        ]
        write_part(source / f"{''.join(entry_days)}.parquet", "charts", rows)
        return tuples(
            job.run(str(source)).select("fifth_region", "reached_day", "days_to_reach")
        )

    assert ingest_and_get_alerts(a=11, b=12, c=13, d=14) == []
    assert ingest_and_get_alerts(e=15, f=16) == [("e", datetime.date(2021, 3, 15), 4)]
    assert ingest_and_get_alerts(f=1) == [("d", datetime.date(2021, 3, 14), 13)]


def test_running_job_updates_table_as_files_arrive(session, tmp_path):
    source = tmp_path / "arrivals.parquet"
    job = ChartSpans(session, str(tmp_path))
    write_part(
        source / "0.parquet",
        "charts",
        [chart_row(day="2021-03-10"), chart_row(day="2021-03-12")],
    )
    write_part(tmp_path / "late.parquet", "charts", [chart_row(day="2021-03-01")])
    (query,) = job.start(str(source), interval="100 milliseconds")
    try:
        query.processAllAvailable()
        assert tuples(job.result().select("chart_days", "chart_entries")) == [(2, 2)]
        (source / "1.parquet").hardlink_to(tmp_path / "late.parquet")
        # Wait twice: the first call can return after a directory listing that started before the file existed.
        query.processAllAvailable()
        query.processAllAvailable()
        assert tuples(job.result().select("chart_days", "chart_entries")) == [(11, 3)]
    finally:
        query.stop()


def test_resume_rejects_changed_study_cohort_model_or_job_type(session, tmp_path):
    features = table(session, "features", [feature_row()])
    source = tmp_path / "arrivals.parquet"
    source.mkdir()
    for name, centroid in (("first", 1.0), ("second", 2.0)):
        ClusterModel(Scaler(("tempo",), (10.0,)), ((centroid,),)).save(
            session, str(tmp_path / name)
        )
    cohort_keys = features.select(features.id.alias("track_id"))
    cases = [
        (CohortJoin, [features], [features, Study(year=2020)], "study"),
        (
            RegionStatistics,
            [features, cohort_keys],
            [features, cohort_keys.limit(0)],
            "cohort",
        ),
        (StyleScoring, [str(tmp_path / "first")], [str(tmp_path / "second")], "model"),
    ]
    for job_class, original_args, changed_args, setting in cases:
        job_class(session, str(tmp_path / setting), *original_args).run(str(source))
        with pytest.raises(InputError, match=f"started with another {setting};"):
            job_class(session, str(tmp_path / setting), *changed_args).run(str(source))
    with pytest.raises(InputError, match="another job"):
        ChartSpans(session, str(tmp_path / "study")).run(str(source))


def test_batches_do_not_read_raw_catalogue_and_joined_rows_leave_pending_table(
    session, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        StoredTable,
        "consolidate",
        partialmethod(StoredTable.consolidate, max_folders=1),
    )
    write_part(
        tmp_path / "features.parquet",
        "features",
        [feature_row("A1"), feature_row("B2")],
    )
    features = load_table(session, str(tmp_path), "features")
    source = tmp_path / "arrivals.parquet"
    join_job = CohortJoin(session, str(tmp_path / "join"), features)
    stats_job = RegionStatistics(
        session, str(tmp_path / "pool"), features, features.selectExpr("id AS track_id")
    )
    # Corrupt the catalogue file so that any later read of it fails.
    (tmp_path / "features.parquet").write_bytes(b"no longer a table")

    write_part(
        source / "0.parquet",
        "charts",
        [chart_row("A1", region="Peru"), chart_row("B2", region="Peru")],
    )
    assert join_job.run(str(source)).isEmpty()
    write_part(source / "1.parquet", "charts", [chart_row("A1"), chart_row("Unknown")])
    assert_same_rows(
        tuples(join_job.run(str(source)).select("region")),
        [("Peru",), ("South Korea",)],
    )
    assert tuples(join_job.waiting.read().select("track_id")) == [("B2",)]
    assert_same_rows(
        tuples(stats_job.run(str(source)).select("region", "cnt")),
        [("Peru", 2), ("South Korea", 1)],
    )
