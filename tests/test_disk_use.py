"""Tests that jobs avoid unnecessary shuffles and sorts of wide rows, and that task size stays bounded."""

import gzip
import re
from datetime import UTC, datetime
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamWriter

from chartreach.analyses.cohort import Cohort
from chartreach.analyses.quality import audit_trend_labels
from chartreach.operators import joins
from chartreach.plans.full_run import StudyRun
from chartreach.plans.maintenance import MaintainedStudy
from chartreach.plans.merging import CHART_RULES, UpsertTable
from chartreach.plans.validation import validate_raw_tables
from chartreach.queries.ingest import resplit_reexported_months
from chartreach.schemas import CHART_COLUMNS
from chartreach.sources.monthly import read_months, split_by_month
from chartreach.sources.scratch import materialize_with_stats
from chartreach.streaming.charts import MonthSplit
from tests.datasets import write_tables
from tests.helpers import (
    assert_same_rows,
    chart_row,
    feature_row,
    get_data_file_mtimes,
    get_query_plan,
    create_session_with_config,
    table,
    tuples,
)

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def make_chart_updates_df(spark, rows):
    received_at = datetime(2022, 1, 1, tzinfo=UTC)
    updates = (
        {**row, "update_id": update_id, "received_at": received_at}
        for update_id, row in enumerate(rows)
    )
    return table(spark, "chart_updates", updates)


@pytest.fixture
def raw_paths(spark, tmp_path):
    tables = {
        "charts": [chart_row(), chart_row(), chart_row(day="2021-04-01")],
        "features": [feature_row()],
    }
    for name, rows in tables.items():
        table(spark, name, rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    return [str(tmp_path / f"{name}.parquet") for name in tables]


@pytest.fixture
def large_exports(monkeypatch):
    """Force the monthly split to use the code path for large exports."""
    monkeypatch.setattr("chartreach.sources.monthly.MAX_GATHERED_ROWS", 0)


@pytest.fixture
def partitioned_writes(monkeypatch):
    """Record each partitioned write's query plan and concurrent writer limit, beyond which a task sorts its rows."""
    writes = []
    original_partition_by = DataFrameWriter.partitionBy

    def record_write(writer, *columns):
        writes.append(
            (
                get_query_plan(writer._df),
                int(writer._df.sparkSession.conf.get(MAX_FILE_WRITERS_KEY)),
            )
        )
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", record_write)
    return writes


@pytest.fixture
def shuffled_rows(monkeypatch):
    """Capture the left DataFrame of each salted join, with the broadcast threshold set to 4,000 bytes."""
    left_dfs, salted_join = [], joins.salted_join
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 4_000)
    monkeypatch.setattr(
        joins,
        "salted_join",
        lambda df, *args: left_dfs.append(df) or salted_join(df, *args),
    )
    return left_dfs


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_bloom_filter_join_is_exact_and_shuffles_few_unmatched_rows(
    spark, shuffled_rows, how
):
    df = spark.range(10_000).selectExpr("id", "nullif(id % 5000, 10) AS key")
    lookup_df = spark.range(600).selectExpr(
        "nullif(id % 500 * 10, 20) AS key", "id AS value"
    )
    joined_df = joins.join_with_bloom_filter(
        df, materialize_with_stats(lookup_df, "lookup"), ["key"], how
    )
    assert_same_rows(tuples(joined_df), tuples(df.join(lookup_df, ["key"], how)))
    assert shuffled_rows[0].count() < 1_400


def test_large_upsert_avoids_shuffling_unchanged_rows(
    spark, shuffled_rows, tmp_path, monkeypatch
):
    monkeypatch.setattr("chartreach.plans.merging.REWRITE_SHARE", float("inf"))
    charts = UpsertTable(spark, str(tmp_path), CHART_RULES)
    charts.load(table(spark, "charts", (chart_row(f"T{i}") for i in range(3_000))))
    charts.merge(
        make_chart_updates_df(
            spark, (chart_row(f"T{i}", streams="7") for i in range(200))
        )
    )
    assert dict(tuples(charts.read().groupBy("streams").count())) == {
        "7": 200,
        "100": 2_800,
    }
    assert shuffled_rows[0].count() < 400


def test_large_cohort_join_avoids_shuffling_non_cohort_rows(spark, shuffled_rows):
    rows = (
        chart_row(f"T{i}", region="South Korea" if i < 300 else "Peru")
        for i in range(3_000)
    )
    features_df = table(spark, "features", (feature_row(f"T{i}") for i in range(3_000)))
    assert (
        Cohort(table(spark, "charts", rows), features_df).joined_table().count() == 300
    )
    assert [df.count() < 500 for df in shuffled_rows] == [True, True]


def test_large_refresh_does_not_shuffle_or_sort_joined_rows(
    spark, shuffled_rows, partitioned_writes, tmp_path, monkeypatch
):
    monkeypatch.setattr("chartreach.plans.merging.REWRITE_SHARE", float("inf"))
    track_ids = [f"T{i}" for i in range(200)]
    features_df = table(
        spark, "features", map(feature_row, [*track_ids, "Quiet", "Late", "Outside"])
    )
    unchanged_rows = [
        chart_row("Quiet"),
        chart_row("Quiet", "2021-05-01"),
        chart_row("Late", "2021-04-31", "Peru"),
    ]
    unchanged_rows.append(chart_row("Outside", region="Peru"))
    updated_rows = [
        chart_row(track_id, streams="7") for track_id in [*track_ids, "Late"]
    ]
    study = MaintainedStudy(spark, str(tmp_path))
    study.store.load(
        table(spark, "charts", [*unchanged_rows, *map(chart_row, track_ids)]),
        features_df,
    )
    study.catch_up()
    study.refresh(
        make_chart_updates_df(spark, updated_rows), table(spark, "feature_updates", [])
    )

    assert not any({"region", "tempo"} <= set(df.columns) for df in shuffled_rows)
    assert [max_writers > 13 for _, max_writers in partitioned_writes] == [True] * 4
    assert spark.conf.get(MAX_FILE_WRITERS_KEY, None) is None
    expected_df = Cohort(
        table(spark, "charts", unchanged_rows + updated_rows), features_df
    ).joined_table()
    assert_same_rows(tuples(study.read()), tuples(expected_df))


def test_initial_load_shuffles_only_small_month_partitions(
    spark, partitioned_writes, tmp_path, monkeypatch
):
    monkeypatch.setattr("chartreach.sources.partitioned.FEWEST_UNSHUFFLED", 2)
    days = [
        f"{year}-{month:02d}-01"
        for year in (2019, 2020, 2021)
        for month in range(1, 13)
    ]
    df = table(
        spark,
        "charts",
        (
            chart_row(day=day)
            for day in [*days, *days, "1999-01-01", "2021-02-30", None]
        ),
    )
    df.coalesce(1).write.parquet(str(tmp_path / "export"))
    charts = UpsertTable(spark, str(tmp_path / "store"), CHART_RULES)
    charts.load(spark.read.parquet(str(tmp_path / "export")))

    ((plan, _),) = partitioned_writes
    plan_tree = plan.partition("\n\n")[0]
    assert (plan_tree.count("Scan parquet"), plan_tree.count("Exchange")) == (3, 1)
    assert_same_rows(tuples(charts.read().drop("update_id")), tuples(df))
    assert [
        charts.keyed_rows([month]).count()
        for month in ("1999-01", "2021-02", "undated")
    ] == [1, 2, 2]


def test_validation_partitions_by_verdict_without_sorting(
    spark, raw_paths, partitioned_writes, tmp_path
):
    counts_df = validate_raw_tables(spark, *raw_paths, str(tmp_path / "checked"))
    assert tuples(counts_df.where("failed_rows > 0")) == [
        ("charts", "repeated_row", 1, 3)
    ]
    assert [max_writers > 2 for _, max_writers in partitioned_writes] == [True, True]


@pytest.mark.usefixtures("large_exports")
def test_split_stage_writes_compressed_archive_without_shuffle(
    spark, raw_paths, partitioned_writes, tmp_path
):
    study_run = StudyRun(spark, *raw_paths, str(tmp_path / "study"))
    study_run.run("split")
    ((plan, _),) = partitioned_writes
    assert "Exchange" not in plan
    file_contents = (
        gzip.decompress(path.read_bytes()).decode()
        for path in (tmp_path / "study").rglob("part-*")
    )
    assert {text.partition("\n")[0] for text in file_contents} == {
        ",".join(CHART_COLUMNS)
    }
    stored_df = read_months(spark, study_run.folder.monthly_charts).drop("ym")
    assert_same_rows(tuples(stored_df), tuples(spark.read.parquet(raw_paths[0])))


@pytest.mark.usefixtures("large_exports")
def test_reexport_overwrites_only_its_month_partitions_without_shuffle(
    spark, partitioned_writes, tmp_path
):
    split_by_month(
        table(spark, "charts", [chart_row(), chart_row(day="2021-04-01")] * 20),
        str(tmp_path),
    )
    april_mtimes = get_data_file_mtimes(tmp_path / "ym=2021-04")
    split_by_month(
        table(spark, "charts", [chart_row(), chart_row(day="2021-05-01")]),
        str(tmp_path),
    )
    assert ["Exchange" in plan for plan, _ in partitioned_writes] == [False, False]
    counts_df = read_months(spark, str(tmp_path)).groupBy("ym").count()
    assert dict(tuples(counts_df)) == {"2021-03": 1, "2021-04": 20, "2021-05": 1}
    assert get_data_file_mtimes(tmp_path / "ym=2021-04") == april_mtimes


@pytest.mark.usefixtures("large_exports")
def test_archive_of_two_large_exports_is_under_a_third_of_raw_size(
    spark, tmp_path, monkeypatch
):
    archive_dir = tmp_path / "archive"
    monkeypatch.setattr(
        "chartreach.queries.ingest.scratch_folder", lambda *_: str(archive_dir)
    )
    initial = [
        chart_row(f"T{i}", day)
        for day in ("2021-03-01", "2021-04-01")
        for i in range(500)
    ]
    reexport = [
        chart_row(f"T{i}", day)
        for day in ("2021-04-02", "2021-05-01")
        for i in range(300)
    ]
    totals_df = resplit_reexported_months(
        spark, write_tables(tmp_path, {"charts": initial, "charts_reexport": reexport})
    )

    expected = [
        ("2021-03", 500, 500, 50_000),
        ("2021-04", 300, 300, 30_000),
        ("2021-05", 300, 300, 30_000),
    ]
    assert_same_rows(tuples(totals_df), expected)
    uncompressed_bytes = sum(
        len(",".join(row.values())) for row in initial[:500] + reexport
    )
    assert (
        0
        < sum(path.stat().st_size for path in archive_dir.rglob("part-*"))
        < uncompressed_bytes / 3
    )


def test_plain_and_gzip_partitions_overwrite_each_other_and_are_read_together(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("chartreach.sources.monthly.MAX_GATHERED_ROWS", 4)
    # Synthetic titles covering CSV edge cases.
    titles = [' Say "Hi", 🌙 ', "two\r\nlines\n", "back\\slash\r", None]

    def write_partitions(*days, **options):
        df = table(
            spark,
            "charts",
            (chart_row(day=day, title=title) for day in days for title in titles),
        )
        split_by_month(df, str(tmp_path), **options)
        return sorted(
            {(path.parent.name, path.suffix) for path in tmp_path.rglob("part-*")}
        )

    def assert_stored(*days):
        stored_df = read_months(spark, str(tmp_path)).select("chart_date", "title")
        assert_same_rows(
            tuples(stored_df), [(day, title) for day in days for title in titles]
        )

    assert write_partitions("2021-03-01", "2021-04-01", gzip=False) == [
        ("ym=2021-03", ".csv"),
        ("ym=2021-04", ".csv"),
    ]
    assert write_partitions("2021-03-02", "2021-04-02") == [
        ("ym=2021-03", ".gz"),
        ("ym=2021-04", ".gz"),
    ]
    assert_stored("2021-03-02", "2021-04-02")
    assert write_partitions("2021-04-03") == [
        ("ym=2021-03", ".gz"),
        ("ym=2021-04", ".csv"),
    ]
    assert_stored("2021-03-02", "2021-04-03")


@pytest.mark.parametrize("open_months", [3, 13])
@pytest.mark.usefixtures("large_exports")
def test_interleaved_months_are_split_without_shuffle_regardless_of_writer_limit(
    spark, partitioned_writes, tmp_path, monkeypatch, open_months
):
    monkeypatch.setattr("chartreach.sources.monthly.OPEN_MONTHS", open_months)
    monkeypatch.setattr("chartreach.sources.monthly.RECORDS_PER_FILE", 4)
    df = table(
        spark,
        "charts",
        (chart_row(f"T{i}", f"2021-{i % 12 + 1:02d}-01") for i in range(120)),
    )
    split_by_month(df.coalesce(1), str(tmp_path))
    assert [
        ("Exchange" in plan, max_writers) for plan, max_writers in partitioned_writes
    ] == [(False, open_months)]
    assert len(get_data_file_mtimes(tmp_path)) == 12 * 3
    assert_same_rows(
        tuples(read_months(spark, str(tmp_path))),
        tuples(df.selectExpr("left(chart_date, 7)", "*")),
    )


def test_trend_audit_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr("chartreach.analyses.quality.AUDITED_PER_TASK", 3)
    rows = [
        chart_row(chart_rank="5"),
        chart_row(day="2021-03-02"),
        chart_row(day="2021-03-02", chart_rank="9"),
    ]
    for copies in (2, 20):
        audit_df = audit_trend_labels(table(spark, "charts", rows * copies))
        assert (
            re.findall(
                r"hashpartitioning\(track_id.*, (\d+)\)", get_query_plan(audit_df)
            )
            == [str(copies)] * 2
        )
        assert dict(tuples(audit_df.select("move", "row_count"))) == {
            "NEW": copies,
            "UP": 2 * copies,
        }


def test_stream_partitions_by_month_without_shuffle_or_sort(
    spark, raw_paths, tmp_path, capsys
):
    session = create_session_with_config(spark, {})
    original_conf = session.conf.getAll
    job = MonthSplit(session, str(tmp_path / "job"))
    with patch.object(
        DataStreamWriter, "start", autospec=True, side_effect=DataStreamWriter.start
    ) as start_spy:
        (query,) = job.start(raw_paths[0])
    query.awaitTermination()
    assert (
        int(start_spy.call_args.args[0]._df.sparkSession.conf.get(MAX_FILE_WRITERS_KEY))
        > 2
    )
    query.explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Exchange" not in plan
    assert dict(tuples(job.result().select("ym", "row_count"))) == {
        "2021-03": 2,
        "2021-04": 1,
    }
    assert session.conf.getAll == original_conf
