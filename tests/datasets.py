"""Test datasets for the built-in queries. All rows are synthetic, and the data quality issues are intentional."""

from __future__ import annotations

import csv
import datetime
import io
import random
from collections.abc import Mapping, Sequence
from concurrent.futures import Executor, Future
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from chartreach.queries import available_queries
from chartreach.queries.statements import load_statement
from chartreach.schemas import AUDIO_VALUES, CHART_COLUMNS, TABLES
from tests.helpers import chart_row, feature_row

REGIONS = [
    "South Korea",
    " KOREA, Republic of",
    "Global",
    " global ",
    "Ébrasil",
    "Zed",
    "alpha",
    'Quo"te',
    r"\N",
]
TITLES = [
    "Plain",
    " padded ",
    'Say "Hi", you',
    "two\nlines",
    "two\r\nlines",
    "back\\",
    r"\N",
    "#1",
    "노래 🌙" * 9,
]
MALFORMED_VALUES = {
    "chart_date": [
        "2021/03/05",
        "2021-3-5",
        "2021-03-05 00:00:00",
        "2021-03-05 24:00:00",
        "2021-02-30",
        "2021",
    ],
    "streams": [
        "123.0",
        " 5 ",
        "+7",
        "1873.7",
        "0",
        "-1",
        "n/a",
        "12,480",
        "2.4e4",
        "9" * 20,
        "5\n",
        ".5",
    ],
    "chart_rank": ["12.0", " 7", "-", "0", "201", "3000000000"],
    "url": [
        "https://music.example/album/Z9",
        "https://music.example/track/?id=T1",
        "/track//track/T2",
    ],
    "title": TITLES + ["  "],
    "region": [],
    "chart": [],
    "artist": [" SOMEONE"],
    "trend": [],
}
CONSTANT = [("Zero", "0"), ("Even", "33"), ("Same", "33")]
BAD_AUDIO = [
    None,
    "n/a",
    "NaN",
    "0,5",
    "1e999",
    "Infinity",
    "1d",
    " 0.25 ",
    "3.2e-05",
    ".5",
]


class Dataset:
    """A directory of Parquet tables, with cached Spark query results and a DuckDB connection to the same tables."""

    def __init__(self, spark: SparkSession, folder: str, pool: Executor):
        self.folder = folder
        self._spark = spark
        self._pool = pool
        self._results: dict[str, Future[pa.Table]] = {}
        self._duckdb = duckdb.connect(config={"threads": 2})
        for table_name in TABLES:
            self._duckdb.register(
                table_name, pq.read_table(f"{folder}/{table_name}.parquet")
            )

    def start(self, *query_names: str) -> None:
        for query_name in set(query_names) - set(self._results):
            self._results[query_name] = self._pool.submit(self._run, query_name)

    def arrow_result(self, query_name: str) -> pa.Table:
        self.start(query_name)
        return self._results[query_name].result()

    def result(self, query_name: str) -> list[dict]:
        return self.arrow_result(query_name).to_pylist()

    def arrow_stated(self, statement_name: str) -> pa.Table:
        return self._duckdb.sql(load_statement(statement_name)).to_arrow_table()

    def stated(self, statement_name: str) -> list[dict]:
        """Run one of the library's DuckDB SQL statements and return its rows."""
        return self.arrow_stated(statement_name).to_pylist()

    def table(self, table_name: str) -> list[dict]:
        return self._duckdb.table(table_name).to_arrow_table().to_pylist()

    def _run(self, query_name: str) -> pa.Table:
        return available_queries()[query_name](self._spark, self.folder).toArrow()


def write_part(path: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name])), path
    )


def write_tables(
    data_dir: Path, tables: Mapping[str, Sequence[Mapping]], num_parts: int = 3
) -> str:
    """Write each table in TABLES as a directory of Parquet files. Tables that are not provided are written empty."""
    for name in TABLES:
        for part in range(num_parts):
            write_part(
                data_dir / f"{name}.parquet" / f"{part}.parquet",
                name,
                tables.get(name, [])[part::num_parts],
            )
    return str(data_dir)


def messy_tables() -> dict[str, list[dict]]:
    """Build small, skewed tables with many nulls, ties and duplicates. One track accounts for a third of the rows."""
    rng = random.Random(7)
    tracks = [f"T{i}" for i in range(70)]
    charts = _chart_rows(rng, tracks, 450)
    charts += [chart_row("T0", region="One Hit", streams=str(i)) for i in range(120)]
    charts += [chart_row(f"T{i % 12}", region="Flat", streams="7") for i in range(130)]
    charts += [
        chart_row(f"T{i % 12}", region="Silent", streams=None) for i in range(130)
    ]
    charts += [
        chart_row(track, region=region, streams=streams)
        for region in REGIONS
        for track, streams in CONSTANT
    ]
    charts += rng.choices(charts, k=200) + [charts[0]] * 300
    rng.shuffle(charts)

    catalogue = [
        *tracks[:62],
        *(f"C{i}" for i in range(90)),
        *rng.choices(tracks, k=10),
        None,
        None,
    ]
    features = [_feature_row(rng, track) for track in catalogue]
    features += rng.choices(features, k=8) + [
        feature_row(track) for track in ("T0", "Zero", "Even", "Same", "Twin")
    ]

    chart_updates = [
        {**row, "streams": str(rng.randrange(999))}
        for row in rng.choices(charts[:200], k=200)
    ]
    feature_updates = [
        _feature_row(rng, rng.choice([*tracks[40:], "C1", "New", None]))
        for _ in range(60)
    ]
    return {
        "charts": charts,
        "features": features,
        "charts_reexport": [
            chart_row(day=day)
            for day in ("2021/12/1", "2022-01-05", "2021-01-32", None)
        ],
        "chart_updates": _feed(rng, chart_updates + _chart_rows(rng, tracks, 30)),
        "feature_updates": _feed(rng, feature_updates),
        "chart_files": [
            {"file_id": i, "file_name": f"{i}.csv", "body": _file_body(rng, charts)}
            for i in range(30)
        ],
        "listed_urls": [
            {"url": url}
            for url in (None, "/album/T5", " /track/T1?x ", "/track/T1", "/track/T0")
        ],
    }


def edge_case_tables() -> dict[str, list[dict]]:
    """Build tables with one cohort track, constant audio features, boundary dates, huge values and all-null rows."""
    rng = random.Random(1)
    charts = [
        chart_row(
            "T0",
            f"2021-{month:02d}-{day:02d}",
            region,
            streams=str(10**15 + rng.randrange(10**9)),
        )
        for region in ["Korea", *"ABCDEFG"]
        for month in range(1, 13)
        for day in rng.choices(range(1, 29), k=10)
    ]
    charts += [
        chart_row("T1", day, "A")
        for day in ("0001-01-01", "0999-02-03", "1582-10-10", "9999-12-31")
    ]
    charts += [
        chart_row("T9", region="Huge", streams=str(2**53 + 1)),
        chart_row(None),
        {},
        {},
    ]
    message = {
        "received_at": datetime.datetime(1500, 1, 1, tzinfo=datetime.timezone.utc)
    }
    return {
        "charts": charts,
        "features": [
            *(feature_row(f"T{i}", artist_ids="['a']") for i in range(14)),
            {},
        ],
        "charts_reexport": [{}],
        "chart_updates": [
            {**message, "update_id": -1},
            {**message, "update_id": 2**62, **chart_row(day="9999-12-31")},
        ],
        "feature_updates": [
            {**message, "update_id": 1, **feature_row("New", tempo="3")}
        ],
        "chart_files": [{"file_id": 1, "file_name": "empty.csv", "body": ""}],
        "listed_urls": [{}],
    }


def _chart_rows(
    rng: random.Random, tracks: Sequence[str], num_chart_runs: int
) -> list[dict]:
    rows = []
    for _ in range(num_chart_runs):
        track_idx = 0 if rng.random() < 1 / 3 else rng.randrange(len(tracks))
        start_date = rng.choice(
            [
                datetime.date(2020, 12, 20),
                datetime.date(2021, 2, 20),
                datetime.date(2021, 11, 15),
            ]
        )
        start_date += datetime.timedelta(days=rng.randrange(45))
        region = rng.choice(REGIONS)
        chart = rng.choice(["top200", "top200", "viral50"])
        for offset in rng.sample(range(12), rng.randint(1, 11)):
            row = chart_row(
                tracks[track_idx],
                str(start_date + datetime.timedelta(days=offset)),
                region,
                chart=chart,
            )
            row["title"] = (
                TITLES[track_idx]
                if track_idx < len(TITLES)
                else f"Song {(track_idx + offset // 11) // 2}"
            )
            row["chart_rank"], row["trend"] = str(rng.randint(1, 6)), rng.choice(
                ["UP", "DOWN", "SAME", "NEW"]
            )
            row["streams"] = (
                str(rng.choice([10, 10, 20, 50, rng.randrange(10**6)]))
                if chart == "top200"
                else None
            )
            row["url"] += "?from=share" * (rng.random() < 0.1)
            if rng.random() < 0.15:
                column = rng.choice(list(MALFORMED_VALUES))
                row[column] = rng.choice([*MALFORMED_VALUES[column], None])
            rows.append(row)
    return rows


def _feature_row(rng: random.Random, track: str | None) -> dict:
    row = feature_row(track, **{name: f"{rng.random():.6f}" for name in AUDIO_VALUES})
    base_artist_id = rng.randrange(120)
    artist_ids = [
        f"a{base_artist_id + rng.randrange(4)}" for _ in range(rng.randrange(4))
    ]
    row |= {
        "tempo": f"{rng.uniform(60, 200):.3f}",
        "name": rng.choice(TITLES),
        "artist_ids": str(artist_ids),
    }
    row["artists"] = str(
        ["Someone", f"O'Neil, {base_artist_id % 3}", 'The "Band"'][: len(artist_ids)]
    )
    if rng.random() < 0.2:
        row[rng.choice([*AUDIO_VALUES, "artist_ids"])] = rng.choice(BAD_AUDIO)
    return row


def _feed(rng: random.Random, rows: Sequence[dict]) -> list[dict]:
    start_time = datetime.datetime(2021, 3, 1, tzinfo=datetime.timezone.utc)
    messages = [
        {
            "update_id": update_id,
            "received_at": start_time
            + datetime.timedelta(hours=23 * rng.randrange(12)),
            **row,
        }
        for update_id, row in enumerate(rows)
    ]
    messages += rng.choices(messages, k=len(messages) // 5)
    rng.shuffle(messages)
    return messages


def _file_body(rng: random.Random, charts: Sequence[dict]) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerow(CHART_COLUMNS)
    for row in rng.sample(charts, rng.randrange(8)):
        writer.writerow(
            [*(row[name] for name in CHART_COLUMNS), "surplus"][
                : rng.choice([9, 9, 9, 0, 4, 10])
            ]
        )
    body = buffer.getvalue()
    return body[: rng.randrange(len(body))] if rng.random() < 0.4 else body
