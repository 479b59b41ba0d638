"""Test readers and writers. All edge-case strings and malformed files are synthetic."""

import gzip
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, repeat, when, xxhash64

from chartreach.schemas import CHART_COLUMNS, text_schema
from chartreach.sources import catalog, delimited, deliveries, monthly, scratch
from chartreach.sources.filesystem import InputError, Journal
from chartreach.sources.stored import PARTITION, KeyedTable, StoredTable
from chartreach.sources.tables import small_table
from chartreach.streaming.job import stream_input
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    chart_row,
    get_data_file_mtimes,
    create_session_with_config,
    stopping_at,
    table,
    tuples,
)

SPECIAL_TEXT_FRAGMENTS = [
    "a",
    "N",
    " ",
    "\t",
    ",",
    '"',
    "\\",
    "\n",
    "\r",
    "\r\n",
    "#",
    "é🌙",
    "\ufeff",
    "\0",
]
SMALL_SPLIT_CONFIG = {
    "spark.sql.files.minPartitionNum": "70",
    "spark.sql.files.openCostInBytes": "0",
}


def generate_edge_case_rows(count=600):
    rng = random.Random(5)
    values = [
        "".join(rng.choices(SPECIAL_TEXT_FRAGMENTS, k=rng.randrange(5))) or None
        for _ in range(3 * count)
    ]
    return [
        *zip(values[::3], values[1::3], values[2::3]),
        (r"\N", r"\\N", None),
        (None,) * 3,
        ("x" * 50_000, "a", "b"),
    ]


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    rows = generate_edge_case_rows()
    schema = text_schema("abc")
    delimited.write_csv(
        small_table(spark, rows, schema), str(tmp_path), records_per_file=40
    )
    assert_same_rows(tuples(delimited.scan_csv(spark, str(tmp_path), schema)), rows)


def test_delimited_round_trip_preserves_strings(spark, tmp_path):
    rows = [("\ufeffa", "b", "c"), *generate_edge_case_rows()]
    schema = "a string, b string, c string"
    delimited.write_delimited(small_table(spark, rows, schema), str(tmp_path))
    assert_same_rows(
        tuples(delimited.load_delimited(spark, str(tmp_path), schema)), rows
    )


def test_write_delimited_omits_header_and_writes_null_marker(spark, tmp_path):
    delimited.write_delimited(
        small_table(spark, [("x", None)], "a string, b double"), str(tmp_path)
    )
    assert "".join(path.read_text() for path in tmp_path.glob("part-*")) == "x,\\N\n"


def test_load_result_reads_all_csv_files_and_maps_columns_by_position(spark, tmp_path):
    (tmp_path / "one.csv").write_text("any,old,names\n Chile ,1.5,2\n")
    (tmp_path / "two.csv").write_text("x,y,z\nPeru,NaN,many\n")
    (tmp_path / "notes.txt").write_text("no\npart,of,it\n")
    result_df = delimited.load_result(
        spark, str(tmp_path), "region string, mean double, cnt bigint"
    )
    assert_same_rows(tuples(result_df), [(" Chile ", 1.5, 2), ("Peru", None, None)])


# Each case is (raw file bytes, expected records).
LINE_ENDING_CASES = {
    "lf": (b"a,b\n1,x\n2,y\n", [("1", "x"), ("2", "y")]),
    "crlf": (b"a,b\r\n3,x\r\n\r\n4,\r\n", [("3", "x"), ("4", None)]),
    "mixed": (
        b"a,b\r\n" + b"5,x\r\n" * 50 + b"6,y\n" * 50,
        [("5", "x"), ("6", "y")] * 50,
    ),
    "lf header": (b"a,b\n7,100\r\n", [("7", "100")]),
    "lone cr": (b"a,b\n8,x\ry\n9,z\r", [("8", "x\ry"), ("9", "z\r")]),
    "quoted": (b'a,b\r\n"x\r\n\r\ny","z\r"\r\n', [("x\r\n\r\ny", "z\r")]),
    "marked": (b'\xef\xbb\xbf"a\n",b\n10,"cut off\n', [("10", "cut off\n")]),
    "header only": (b"\n\na,b", []),
    "empty": (b"", []),
}


def test_catalog_and_streaming_input_reject_oversized_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(deliveries, "MAX_WHOLE_FILE_BYTES", 5)
    (tmp_path / "large.csv").write_text("a\n1\n2\n3\n")
    with pytest.raises(InputError, match="large.csv is too large"):
        catalog.register_external_csv_table(spark, "never_made", str(tmp_path), ["a"])
    with pytest.raises(InputError, match="large.csv is too large"):
        stream_input(spark, str(tmp_path), text_schema("a"), 1)


@pytest.mark.parametrize(
    "large_file_bytes", [0, deliveries.LARGE_FILE_BYTES], ids=["in blocks", "whole"]
)
def test_parse_deliveries_matches_reference_parser_on_random_input(
    spark, monkeypatch, large_file_bytes
):
    monkeypatch.setattr(deliveries, "RECORDS_PER_BLOCK", 2)
    rng = random.Random(11)
    fragments = ["a", " ", ",", ",", ",,,,", '"', '""', "\\", "\n", "\r\n", "🌙"]
    bodies = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)]
    bodies.append('header\n"' + 'long ""field"" ' * 5_000 + '"' + "," * 5_000)
    files_df = small_table(spark, enumerate(bodies), "file_id bigint, body string")
    expected = [
        row
        for file_id, body in enumerate(bodies)
        for row in brute_force.parse_csv_records(file_id, body)
    ]
    assert_same_rows(
        tuples(deliveries.parse_deliveries(files_df, large_file_bytes)), expected
    )


def test_split_by_month_overwrites_only_partitions_present_in_input(spark, tmp_path):
    def write_and_read(*days):
        monthly.split_by_month(
            table(spark, "charts", [chart_row(day=day) for day in days]), str(tmp_path)
        )
        return tuples(
            monthly.read_months(spark, str(tmp_path)).select("ym", "chart_date")
        )

    write_and_read("2021-01-09", "2021-02-01", "2021-02-02", "unknown")
    january_mtimes = get_data_file_mtimes(tmp_path / "ym=2021-01")
    expected = [
        ("2021-01", "2021-01-09"),
        ("2021-02", "2021-02-07"),
        ("2021-03", "2021-03-01"),
    ]
    for _ in range(2):
        assert_same_rows(
            write_and_read("2021/2/7", "2021-03-01 10:00:00", "2021-01-32"), expected
        )
    assert get_data_file_mtimes(tmp_path / "ym=2021-01") == january_mtimes
    assert (
        next(tmp_path.rglob("part-*"))
        .read_text()
        .startswith(",".join(CHART_COLUMNS) + "\n")
    )


def test_failed_load_leaves_partitions_unchanged_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    def make_charts_df(*days):
        return table(spark, "charts", [chart_row(day=day) for day in days])

    def read_stored_dates():
        return sorted(
            day
            for (day,) in tuples(
                monthly.read_months(spark, str(tmp_path)).select("chart_date")
            )
        )

    def fail_on_march_partition(df, *_):
        title = when(
            col("ym") == "2021-03", raise_error(lit("stopped by the test"))
        ).otherwise(col("title"))
        return df.repartitionByRange(2, "ym").withColumn("title", title)

    monthly.split_by_month(make_charts_df("2021-01-09", "2021-02-01"), str(tmp_path))
    update_df = make_charts_df("2021-02-07", "2021-03-01")
    with monkeypatch.context() as patcher, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patcher.setattr(type(update_df), "hint", fail_on_march_partition)
        monthly.split_by_month(update_df, str(tmp_path))
    assert read_stored_dates() == ["2021-01-09", "2021-02-01"]
    monthly.split_by_month(update_df, str(tmp_path))
    assert read_stored_dates() == ["2021-01-09", "2021-02-07", "2021-03-01"]


def test_external_table_reflects_file_changes_and_rejects_different_location(
    spark, tmp_path
):
    catalog.create_database(spark, "external_test", str(tmp_path / "warehouse"))
    for row_count in (2, 3):
        delimited.write_csv(spark.range(row_count), str(tmp_path / "numbers"))
        catalog.register_external_csv_table(
            spark, "external_test.numbers", str(tmp_path / "numbers"), ["number"]
        )
        assert spark.table("external_test.numbers").count() == row_count
    with pytest.raises(InputError, match="already reads"):
        catalog.register_external_csv_table(
            spark, "external_test.numbers", str(tmp_path), ["number"]
        )
    assert spark.catalog.currentDatabase() == "default"


def test_query_dataframe_drops_temp_view(spark):
    session = spark.newSession()
    total_df = catalog.query_dataframe(
        session.range(4), lambda view_name: f"SELECT sum(id) FROM {view_name}"
    )
    assert (total_df.first()[0], session.catalog.listTables()) == (6, [])


def numbers(spark, *values):
    return small_table(spark, zip(values), "number int").withColumn(
        PARTITION, (col("number") % 3).cast("string")
    )


def test_replace_partitions_is_atomic(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    stored_table.overwrite(numbers(spark, 0, 1, 2))
    snapshot_df = stored_table.read()
    with stopping_at(Journal, "add"):
        stored_table.replace_partitions(numbers(spark, 4), ["1", "2"])
    assert_same_rows(tuples(stored_table.read()), [(0,), (1,), (2,)])

    stored_table.replace_partitions(numbers(spark, 4), ["1", "2"])
    assert_same_rows(tuples(StoredTable(spark, str(tmp_path)).read()), [(0,), (4,)])
    assert snapshot_df.count() == 3
    assert len(stored_table.superseded_folders()) == 3
    with pytest.raises(ValueError, match="outside the partitions"):
        stored_table.replace_partitions(numbers(spark, 3), ["1"])


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    with pytest.raises(InputError, match="No table"):
        stored_table.read()
    stored_table.create_if_missing(spark.range(1).schema)
    for batch_id in (0, 1, 1):
        stored_table.append(spark.range(2), batch_id)
    assert stored_table.read().count() == 4


def test_compaction_limits_folder_count_and_preserves_rows(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    folder_counts = []
    stored_table.create_if_missing(spark.range(1).schema)
    for batch_id in range(6):
        stored_table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
        )
        stored_table.consolidate(max_folders=2)
        folder_counts.append(len(stored_table.folders()))
    assert folder_counts == [1, 2, 1, 2, 1, 2]
    assert_same_rows(tuples(stored_table.read()), zip(range(6)))


def test_journal_rejects_conflicting_concurrent_write(spark, tmp_path):
    first_writer = Journal(spark, str(tmp_path))
    second_writer = Journal(spark, str(tmp_path))
    first_writer.add({"writer": 1})
    with pytest.raises(FileExistsError):
        second_writer.add({"writer": 2})
    assert second_writer.latest() == {"writer": 1}
    for i in range(12):
        second_writer.add({"record": i})
        assert Journal(spark, str(tmp_path)).latest() == {"record": i}


def test_upsert_keeps_latest_row_per_key_across_compaction(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=2)
    expected = {}
    for version, keys in enumerate([["a", None], ["b"], ["a"], [None, "c"]]):
        keyed_table.upsert(
            small_table(
                spark, [(key, version) for key in keys], "key string, version int"
            )
        )
        expected |= dict.fromkeys(keys, version)
        assert_same_rows(tuples(keyed_table.read()), expected.items())


def test_upsert_rewrites_base_files_only_when_deltas_are_large(spark, tmp_path):
    def make_df(start, stop, version):
        return spark.range(start, stop, numPartitions=1).select(
            "id", xxhash64("id", lit(version)).alias("value")
        )

    keyed_table = KeyedTable(spark, str(tmp_path), ["id"])
    keyed_table.upsert(make_df(0, 50_000, 0))
    base_files = set(keyed_table.read().inputFiles())
    for i in range(40):
        keyed_table.upsert(make_df(i, i + 1, 1))
    assert (
        base_files < set(keyed_table.read().inputFiles())
        and len(keyed_table.read().inputFiles()) <= 16
    )
    assert (
        keyed_table.read()
        .exceptAll(make_df(0, 40, 1).union(make_df(40, 50_000, 0)))
        .isEmpty()
    )

    KeyedTable(spark, str(tmp_path), ["id"], max_changes=2).upsert(
        make_df(0, 20_000, 2)
    )
    assert (
        base_files.isdisjoint(keyed_table.read().inputFiles())
        and keyed_table.read().count() == 50_000
    )


@pytest.mark.parametrize(("expire_after", "left"), [(None, 3), (3600, 3), (0, 1)])
def test_expiry_is_opt_in_and_removes_only_own_superseded_folders(
    spark, tmp_path, expire_after, left
):
    StoredTable(spark, str(tmp_path)).overwrite(numbers(spark, 0))
    previous_run_mtimes = get_data_file_mtimes(tmp_path)
    stored_table = StoredTable(spark, str(tmp_path), expire_after)
    for values in ([1], [2], [3, 4]):
        stored_table.overwrite(numbers(spark, *values))
    assert len(stored_table.superseded_folders()) == left
    stored_table.replace_partitions(numbers(spark, 6), ["0"])
    assert_same_rows(tuples(stored_table.read()), [(6,), (4,)])
    assert previous_run_mtimes.items() <= get_data_file_mtimes(tmp_path).items()


def test_scratch_tables_use_checkpoint_dir_and_cleanup_preserves_other_files(
    spark, tmp_path
):
    session = create_session_with_config(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    )
    session.conf.set(scratch.CHECKPOINT_SETTING, str(tmp_path))
    (tmp_path / "of another job").write_text("stays")
    with scratch.scratch_scope():
        result = scratch.materialize_with_stats(
            session.range(10).withColumn("text", repeat(lit("é"), 500)), "test"
        )
        assert all(str(tmp_path) in path for path in result.rows.inputFiles())
        assert (result.count, result.size_in_bytes) == (10, 10 * (8 + 8 + 8 + 1000))
    assert list(tmp_path.iterdir()) == [Path(tmp_path / "of another job")]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
