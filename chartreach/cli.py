"""The command line: ``python -m chartreach <command>``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartreach.analyses.cohort import get_cohort_keys
from chartreach.plans.full_run import STAGE_NAMES, StudyRun
from chartreach.plans.intake import ingest_export, register_deliveries, take_in_folder
from chartreach.plans.maintenance import MaintainedStudy, Publication
from chartreach.plans.validation import validate_raw_tables
from chartreach.queries import available_queries
from chartreach.schemas import TABLES
from chartreach.session import build_session
from chartreach.sources.exports import read_input
from chartreach.sources.filesystem import InputError, require_disjoint_paths
from chartreach.sources.monthly import split_by_month
from chartreach.sources.tables import is_parquet, small_table, write_output
from chartreach.streaming.charts import (
    ChartSpans,
    MonthSplit,
    WeeklyStreams,
    WideReachAlerts,
)
from chartreach.streaming.cohort import CohortJoin, RegionStatistics
from chartreach.streaming.feeds import ChartUpsert, FeedLateness, StyleScoring
from chartreach.streaming.job import StreamJob
from chartreach.study import DEFAULT_STUDY, Study

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

STREAM_JOBS = {
    "month-split": MonthSplit,
    "chart-spans": ChartSpans,
    "weekly-streams": WeeklyStreams,
    "wide-reach-alerts": WideReachAlerts,
    "cohort-join": CohortJoin,
    "region-statistics": RegionStatistics,
    "chart-upsert": ChartUpsert,
    "feed-lateness": FeedLateness,
    "style-scoring": StyleScoring,
}
PATH_OPTIONS = {
    "charts": "a chart export; region-statistics takes its cohort from it",
    "features": "the track catalogue with its audio values",
    "chart-updates": "a feed of corrected chart rows",
    "feature-updates": "a feed of new measurements",
    "answers": "where to publish the study's four answers once it is up to date",
    "model": "for style-scoring: the style_model folder of a study",
    "input": "the folder in which files arrive",
    "data": "a folder that holds the input tables as <table>.parquet",
    "output": "where the command keeps what it writes",
}
PREVIEW_ROWS = 30


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a whole study, from raw exports to report tables. Finished stages are skipped."""
    study_run = StudyRun(
        spark, args.charts, args.features, args.output, _study(args), args.database
    )
    study_run.run(args.stage)
    return None if args.stage else study_run.row_counts()


def validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Sort the raw rows into passed and quarantined ones, and count the failures of each rule."""
    return validate_raw_tables(spark, args.charts, args.features, args.output)


def split(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Load a chart export into a monthly archive, replacing the months it covers."""
    if not is_parquet(args.charts):
        return ingest_export(spark, args.charts, args.output)
    require_disjoint_paths(spark, [args.charts], [args.output])
    return split_by_month(_read_input_table(spark, args, "charts"), args.output)


def intake(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a folder of delivered chart files, set their bad records aside and report on each file."""
    return take_in_folder(spark, args.input, args.output)


def register(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Register a folder of chart files in the catalog where it lies, and report what it covers."""
    return register_deliveries(spark, args.input, args.database, args.output)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the charts, the catalogue and the joined table in a form that takes corrections."""
    tables = MaintainedStudy(spark, args.output, _study(args))
    tables.store.load(
        _read_input_table(spark, args, "charts"),
        _read_input_table(spark, args, "features"),
        args.afresh,
    )
    tables.catch_up()


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply any correction feeds to the tables that load has stored, and set up or update one study on them."""
    feeds = (
        (
            _read_input_table(spark, args, feed)
            if getattr(args, feed)
            else small_table(spark, [], TABLES[feed])
        )
        for feed in ("chart_updates", "feature_updates")
    )
    maintained = MaintainedStudy(spark, args.output, _study(args))
    maintained.refresh(*feeds)
    if args.answers:
        Publication(maintained, args.answers).publish()


def stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job on the files that arrive in a folder. It resumes from its checkpoints."""
    return _build_stream_job(spark, args).run(args.input, args.interval)


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a ready-made query on a data folder, and show or store its result."""
    result = available_queries()[args.name](spark, args.data)
    return write_output(result, args.output) if args.output else result


def build_parser() -> argparse.ArgumentParser:
    formats = (
        "A path that ends in .parquet is Parquet; any other is quoted CSV with headers."
    )
    parser = argparse.ArgumentParser(
        prog="chartreach", description="Regional music chart analytics.", epilog=formats
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )

    def add(
        command: Command,
        required: Sequence[str],
        optional: Sequence[str] = (),
        study: bool = False,
    ):
        options = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        options.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_setting,
            help="a Spark setting, as KEY=VALUE",
        )
        for name in (*required, *optional):
            options.add_argument(
                f"--{name}",
                required=name in required,
                metavar="PATH",
                help=PATH_OPTIONS[name],
            )
        if study:
            options.add_argument(
                "--year",
                type=int,
                default=DEFAULT_STUDY.year,
                help="default: %(default)s",
            )
            options.add_argument(
                "--origin",
                default=DEFAULT_STUDY.origin,
                help="text in the origin market's name",
            )
        return options

    running = add(run, ["charts", "features", "output"], study=True)
    running.add_argument(
        "--stage",
        choices=STAGE_NAMES,
        help="run only this stage, even if it has finished",
    )
    running.add_argument(
        "--database",
        help="where to register the catalog tables; default: named after the output",
    )
    add(validate, ["charts", "features", "output"])
    add(split, ["charts", "output"])
    add(intake, ["input", "output"])
    add(register, ["input", "output"]).add_argument(
        "--database", required=True, help="made in the output if missing"
    )
    loading = add(load, ["charts", "features", "output"], study=True)
    loading.add_argument(
        "--afresh",
        action="store_true",
        help="replace stored tables, and drop their corrections",
    )
    add(
        refresh, ["output"], ["chart-updates", "feature-updates", "answers"], study=True
    )
    streaming = add(
        stream, ["input", "output"], ["features", "charts", "model"], study=True
    )
    streaming.add_argument("job", choices=STREAM_JOBS)
    streaming.add_argument(
        "--interval",
        help="keep looking for files, as in '1 minute'; default: stop when done",
    )
    streaming.add_argument(
        "--expire-after",
        type=float,
        metavar="SECONDS",
        help="remove this run's superseded files",
    )
    add(query, ["data"], ["output"]).add_argument(
        "name", choices=available_queries(), metavar="name"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    if args.command is None:
        for name, function in available_queries().items():
            print(f"{name:32}{inspect.getdoc(function).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = args.command(build_session(dict(args.conf)), args)
    except InputError as error:
        print(f"chartreach: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(PREVIEW_ROWS, truncate=40)
    return 0


def _setting(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text}")
    return name, value


def _study(args: argparse.Namespace) -> Study:
    try:
        return Study(args.year, args.origin)
    except ValueError as error:
        raise InputError(str(error)) from error


def _path(args: argparse.Namespace, name: str) -> str:
    if getattr(args, name) is None:
        raise InputError(f"This job needs --{name}")
    return getattr(args, name)


def _read_input_table(
    spark: SparkSession, args: argparse.Namespace, table: str
) -> DataFrame:
    return read_input(spark, _path(args, table), TABLES[table])


def _build_stream_job(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    kind = STREAM_JOBS[args.job]
    job = partial(kind, spark, args.output, expire_after=args.expire_after)
    if kind is CohortJoin:
        return job(_read_input_table(spark, args, "features"), _study(args))
    if kind is RegionStatistics:
        cohort = get_cohort_keys(_read_input_table(spark, args, "charts"), _study(args))
        return job(_read_input_table(spark, args, "features"), cohort, _study(args))
    if kind is StyleScoring:
        return job(_path(args, "model"))
    return job()
