"""Tests for the CLI, using synthetic CSV exports."""

import csv
import re
from pathlib import Path

import pytest

from chartreach import cli
from chartreach.plans.maintenance import MaintainedStudy
from chartreach.queries import available_queries
from chartreach.schemas import TABLES
from tests.helpers import assert_same_rows, chart_row, feature_row, records, tuples


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test session and returns its exit code and output."""
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)

    def run_cli(*args, **options):
        exit_code = cli.main(
            [
                *args,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )
        return exit_code, "".join(capsys.readouterr())

    return run_cli


@pytest.fixture
def export(tmp_path):
    def write_export(name, *rows):
        (tmp_path / name).mkdir()
        with (tmp_path / name / "export.csv").open(
            "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(file, TABLES[name].names)
            writer.writeheader()
            writer.writerows(rows)
        return tmp_path / name

    return write_export


def test_list_describes_every_query(command):
    exit_code, output = command("list")
    assert (exit_code, [line.split()[0] for line in output.splitlines()]) == (
        0,
        list(available_queries()),
    )


def test_query_writes_result_to_parquet(spark, command, messy, tmp_path):
    assert command(
        "query",
        "feature_profile",
        data=messy.folder,
        output=tmp_path / "profile.parquet",
    ) == (0, "")
    assert_same_rows(
        records(spark.read.parquet(str(tmp_path / "profile.parquet"))),
        messy.stated("feature_profile"),
    )


def test_csv_output_encodes_arrays_as_json_and_rejects_existing_directory(
    command, messy_dir, tmp_path
):
    assert command(
        "query", "track_vectors", data=messy_dir, output=tmp_path / "vectors"
    ) == (0, "")
    assert (
        "exists already"
        in command("query", "cohort_tracks", data=messy_dir, output=tmp_path)[1]
    )
    assert 'Zero,"[0.5,0.5,0.5,0.5,0.5]"' in "".join(
        path.read_text() for path in tmp_path.rglob("part-*")
    )


def test_invalid_input_prints_error_without_traceback(command, tmp_path):
    paths = {
        "charts": tmp_path / "missing",
        "features": tmp_path / "features",
        "output": tmp_path / "out",
    }
    assert command("run", **paths) == (
        1,
        f"chartreach: Input not found: {tmp_path / 'missing'}\n",
    )
    assert command("run", **paths, year=21) == (
        1,
        "chartreach: The year must have four digits, got 21\n",
    )
    assert (
        "overlaps the input"
        in command("split", charts=tmp_path, output=tmp_path / "out")[1]
    )
    assert (
        "needs --model"
        in command("stream", "style-scoring", input=tmp_path, output=tmp_path / "out")[
            1
        ]
    )


def test_tables_are_loaded_and_refreshed_from_one_feed(
    spark, command, export, tmp_path
):
    exports = {
        "charts": export("charts", chart_row(title="Two\nlines")),
        "features": export("features", feature_row()),
    }
    feed = export(
        "chart_updates",
        {
            "update_id": 1,
            "received_at": "2021-04-01T00:00:00Z",
            **chart_row(region="Peru"),
        },
    )
    assert command("load", **exports, output=tmp_path / "out")[0] == 0
    assert command("refresh", chart_updates=feed, output=tmp_path / "out")[0] == 0
    joined_df = MaintainedStudy(spark, str(tmp_path / "out")).joined.read()
    assert_same_rows(
        tuples(joined_df.select("title", "region")),
        [("Two\nlines", "South Korea"), ("Song A1", "Peru")],
    )
    assert (
        command(
            "refresh", origin="peru", output=tmp_path / "out", answers=tmp_path / "peru"
        )[0]
        == 0
    )
    assert "Peru,0.5,0.5,0.5,1" in "".join(
        path.read_text() for path in tmp_path.glob("peru/results/q2/*.csv")
    )


def test_stream_and_intake_read_export_directory(command, export, tmp_path):
    input_dir = export("charts", chart_row(day="2021/3/5"), chart_row(day="unknown"))
    assert (
        "|2021-03|"
        in command(
            "stream", "month-split", input=input_dir, output=tmp_path / "stream"
        )[1]
    )
    assert (
        "|2021-03-05|2021-03-05|"
        in command("intake", input=input_dir, output=tmp_path / "intake")[1]
    )
    assert {path.name for path in (tmp_path / "intake").rglob("verdict=*")} == {
        "verdict=accepted",
        "verdict=undated",
    }


def test_split_prints_summary_and_register_reads_export_in_place(
    spark, command, export, tmp_path
):
    folder = export(
        "charts",
        chart_row(day="2021/3/5", title="Two\nlines"),
        chart_row(day="unknown", streams="7"),
    )
    summary = command(
        "split", charts=folder / "export.csv", output=tmp_path / "archive"
    )[1].replace(" ", "")
    assert "|2021-03|1|1|71|100|" in summary and "|NULL|1|0|67|7|" in summary
    for _ in range(2):
        report = command(
            "register", input=folder, output=tmp_path / "warehouse", database="sent"
        )[1].replace(" ", "")
        assert "|SouthKorea|top200|2|1|NULL|NULL|2|107|" in report
    assert spark.table("sent.delivered_charts").inputFiles() == [
        (folder / "export.csv").as_uri()
    ]


def test_query_guide_matches_docstrings():
    guide = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    descriptions = dict(re.findall(r"^\| `(\w+)` \| (.*?) \|", guide, re.MULTILINE))
    assert descriptions == {
        name: function.__doc__ for name, function in available_queries().items()
    }
