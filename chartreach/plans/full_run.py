"""The end-to-end study pipeline, from raw exports to report tables, as restartable stages.

On completion, a stage records digests of its parameters, input files and output files. It is up to date
only while all of them still match. A stage therefore reruns, along with its downstream stages, if its output
is partially written, has since been modified, or was produced from different inputs.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from chartreach.analyses.cohort import Cohort
from chartreach.parallelism import run_concurrently
from chartreach.plans import answers
from chartreach.plans.clustering import publish_styles
from chartreach.plans.layout import ANSWER_LAYOUTS, StudyFolder
from chartreach.plans.preparation import store_joined_table
from chartreach.plans.reporting import REPORTS, publish_reports, read_result
from chartreach.schemas import CHARTS, FEATURES, text_schema
from chartreach.sources.delimited import export_csv, scan_csv
from chartreach.sources.exports import read_input
from chartreach.sources.filesystem import (
    InputError,
    Journal,
    listing_digest,
    require_disjoint_paths,
    require_input,
)
from chartreach.sources.monthly import read_months, split_by_month
from chartreach.sources.scratch import scratch_scope
from chartreach.sources.tables import scan_joined
from chartreach.study import DEFAULT_STUDY, Study

logger = logging.getLogger(__name__)

# Stages in execution order. Stages within a step are independent and run concurrently.
STEPS = (
    ("split", "features"),
    ("prepare",),
    ("analysis", "catalog", "styles"),
    ("reports",),
)
STAGE_NAMES = tuple(name for step in STEPS for name in step)


@dataclass(frozen=True)
class _Stage:
    work: Callable[[], object]
    outputs: tuple[str, ...]
    after: tuple[str, ...] = ()
    source: str | None = None
    parameters: Mapping[str, object] = field(default_factory=dict)


class StudyRun:
    """A pipeline run that reads a chart export and a catalogue (Parquet or CSV) and writes to an output folder."""

    def __init__(
        self,
        spark: SparkSession,
        charts: str,
        features: str,
        output: str,
        study: Study = DEFAULT_STUDY,
        database: str | None = None,
    ):
        self.spark = spark
        self.folder = StudyFolder(output)
        self._stages = _define_stages(
            spark, charts, features, self.folder, study, database
        )
        require_disjoint_paths(
            spark,
            [charts, features],
            (path for stage in self._stages.values() for path in stage.outputs),
        )

    def run(self, stage: str | None = None) -> list[str]:
        """Run all incomplete or stale stages, or only the named stage. Return the names of the stages that ran.

        A failure aborts the run at the end of the current step, so downstream stages never read partial output.
        """
        if stage is not None:
            self._run_alone(stage)
            return [stage]
        for source in filter(None, (stage.source for stage in self._stages.values())):
            require_input(self.spark, source)
        output_digests: dict[str, str] = {}
        executed = []
        for step in STEPS:
            inputs = {name: self._inputs(name, output_digests) for name in step}
            output_digests |= {
                name: self._finished_output(name, inputs[name]) for name in step
            }
            pending = [name for name in step if not output_digests[name]]
            new_digests = run_concurrently(
                self.spark,
                [partial(self._execute, name, inputs[name]) for name in pending],
            )
            output_digests |= zip(pending, new_digests)
            executed += pending
        return executed

    def row_counts(self) -> DataFrame:
        """Return the current data row count of each ``output``, and the number of clustered tracks."""
        spark, folder = self.spark, self.folder
        tables = {
            "monthly_charts": read_months(spark, folder.monthly_charts),
            "joined": scan_joined(spark, folder.joined),
            **answers.read_answers(spark, folder),
            **{
                f"sql_{name}": df
                for name, df in answers.read_sql_answers(spark, folder).items()
            },
        }
        for name, (result_name, _) in REPORTS.items():
            if result_name in ANSWER_LAYOUTS:
                tables[name] = scan_csv(
                    spark, folder.report(name), text_schema(["first_column"])
                )
        count_dfs = [df.agg(lit(name), count("*")) for name, df in tables.items()]
        summary_df = read_result(spark, folder, "cluster_summary")
        count_dfs.append(
            summary_df.agg(
                lit("clustered_tracks"), coalesce(F.sum("track_count"), lit(0))
            )
        )
        return reduce(DataFrame.union, count_dfs).toDF("output", "row_count")

    def _run_alone(self, name: str) -> None:
        if name not in self._stages:
            raise ValueError(
                f"Unknown stage '{name}'; choose from {', '.join(STAGE_NAMES)}"
            )
        output_digests: dict[str, str] = {}
        for upstream in sorted(self._prerequisites(name), key=STAGE_NAMES.index):
            output_digests[upstream] = self._finished_output(
                upstream, self._inputs(upstream, output_digests)
            )
            if not output_digests[upstream]:
                raise InputError(
                    f"Stage '{name}' needs stage '{upstream}', whose output is missing or out of date"
                )
        self._execute(name, self._inputs(name, output_digests))

    def _prerequisites(self, name: str) -> set[str]:
        direct_dependencies = self._stages[name].after
        return set(direct_dependencies).union(
            *(self._prerequisites(upstream) for upstream in direct_dependencies)
        )

    def _inputs(
        self, name: str, output_digests: Mapping[str, str]
    ) -> dict[str, object]:
        """Return the stage's inputs: its parameters, upstream output digests and source digest, if any."""
        stage = self._stages[name]
        inputs = {
            **stage.parameters,
            **{upstream: output_digests[upstream] for upstream in stage.after},
        }
        if stage.source:
            require_input(self.spark, stage.source)
            inputs["source"] = listing_digest(self.spark, [stage.source])
        return inputs

    def _finished_output(self, name: str, inputs: Mapping[str, object]) -> str | None:
        """Return the stage's output digest if the output was built from these inputs and is unchanged, else None."""
        record = Journal(self.spark, self.folder.stage_journal(name)).latest()
        if record is None or record["inputs"] != inputs:
            return None
        output_digest = listing_digest(self.spark, self._stages[name].outputs)
        return output_digest if output_digest == record["output"] else None

    def _execute(self, name: str, inputs: Mapping[str, object]) -> str:
        logger.info("Running stage %s", name)
        with scratch_scope():
            self._stages[name].work()
        output_digest = listing_digest(self.spark, self._stages[name].outputs)
        Journal(self.spark, self.folder.stage_journal(name)).add(
            {"inputs": inputs, "output": output_digest}
        )
        return output_digest


def _define_stages(
    spark: SparkSession,
    charts: str,
    features: str,
    folder: StudyFolder,
    study: Study,
    database: str | None,
) -> dict[str, _Stage]:
    def split_charts() -> None:
        # The archive mirrors the export, so drop partitions for months that are no longer in the export.
        # It dominates a study's storage and its files are read whole anyway, so gzip doesn't reduce parallelism.
        split_by_month(
            read_input(spark, charts, CHARTS),
            folder.monthly_charts,
            keep_other_months=False,
            gzip=True,
        )

    def export_features() -> None:
        export_csv(read_input(spark, features, FEATURES), folder.features_csv)

    def prepare_joined_table() -> None:
        features_df = scan_csv(spark, folder.features_csv, FEATURES)
        store_joined_table(
            Cohort(read_months(spark, folder.monthly_charts), features_df, study),
            folder.joined,
        )

    def run_catalog_queries() -> None:
        answers.publish_sql_answers(
            answers.register_analysis_view(
                spark, folder, study, database, monthly=True
            ),
            folder,
        )

    ingest_stages = ("split", "features")
    result_paths = tuple(map(folder.result, ANSWER_LAYOUTS))
    sql_result_paths = tuple(map(folder.sql_result, ANSWER_LAYOUTS))
    cluster_paths = (
        folder.style_model,
        folder.result("cluster_summary"),
        folder.result("cluster_region_streams"),
    )
    report_paths = tuple(map(folder.report, REPORTS))
    return {
        "split": _Stage(split_charts, (folder.monthly_charts,), source=charts),
        "features": _Stage(export_features, (folder.features_csv,), source=features),
        "prepare": _Stage(
            prepare_joined_table,
            (folder.joined,),
            after=ingest_stages,
            parameters=asdict(study),
        ),
        "analysis": _Stage(
            lambda: answers.publish_answers(spark, folder),
            result_paths,
            after=("prepare",),
        ),
        "catalog": _Stage(
            run_catalog_queries,
            sql_result_paths,
            after=ingest_stages,
            parameters={**asdict(study), "database": database},
        ),
        "styles": _Stage(
            lambda: publish_styles(spark, folder), cluster_paths, after=("prepare",)
        ),
        "reports": _Stage(
            lambda: publish_reports(spark, folder),
            report_paths,
            after=("analysis", "styles"),
        ),
    }
