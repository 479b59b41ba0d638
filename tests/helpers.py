"""Test helpers for building small DataFrames and comparing rows."""

from __future__ import annotations

import io
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, SparkSession

from chartreach.schemas import AUDIO_VALUES, TABLES
from chartreach.sources.tables import small_table


def chart_row(
    track: str | None = "A1",
    day: str | None = "2021-03-01",
    region: str | None = "South Korea",
    **values,
):
    url = None if track is None else f"https://music.example/track/{track}"
    row = {
        "title": f"Song {track}",
        "chart_rank": "1",
        "chart_date": day,
        "artist": "Someone",
        "url": url,
    }
    return {
        **row,
        "region": region,
        "chart": "top200",
        "trend": "SAME",
        "streams": "100",
        **values,
    }


def feature_row(track: str | None = "A1", **values):
    return {"id": track, **dict.fromkeys(AUDIO_VALUES, "0.5"), **values}


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the named table's schema. Columns missing from a row are null."""
    schema = TABLES[name]
    return small_table(
        spark, ([row.get(column) for column in schema.names] for row in rows), schema
    )


def records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def tuples(rows: DataFrame) -> list[tuple]:
    return [tuple(row) for row in rows.collect()]


def group_rows(rows: Iterable[Mapping], *keys: str) -> dict:
    """Group rows by the given columns. Group keys are scalars for one column and tuples for several."""
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return dict(groups)


def assert_same_rows(
    actual: Iterable, expected: Iterable, tolerance: float = 1e-8
) -> None:
    """Assert that the rows (tuples or dicts) are equal, ignoring order. Floats are compared within a tolerance."""
    actual, expected = (
        sorted(map(_row_to_tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def get_query_plan(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain("formatted")
    return buffer.getvalue()


def create_session_with_config(
    spark: SparkSession, config: Mapping[str, str]
) -> SparkSession:
    """Create a separate session with the given config, so queries running on the original are unaffected."""
    session = spark.newSession()
    for key, value in config.items():
        session.conf.set(key, value)
    return session


def get_data_file_mtimes(data_dir: Path) -> dict[str, int]:
    """Map the relative path of each part file under a directory to its modification time in nanoseconds."""
    return {
        str(path.relative_to(data_dir)): path.stat().st_mtime_ns
        for path in data_dir.rglob("part-*")
    }


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(
    owner: object, name: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a failure before or after the nth call to a function, and assert that the job fails with it."""
    original = getattr(owner, name)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedJobFailure("stopped by the test")

    with patch.object(owner, name, fail_on_nth_call), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def _row_to_tuple(row) -> tuple:
    return tuple(row.values() if isinstance(row, Mapping) else row)


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if isinstance(value, (str, list)) or value is None
    ]
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return (
        exact_values,
        non_float_values,
        [value for value in row if isinstance(value, float)],
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
