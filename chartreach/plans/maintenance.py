"""Incrementally maintain each study's joined table and results from shared chart and feature tables.

Each study records the store version its joined table was built from, and each publication does the same for its
results. A stale study can therefore be detected and refreshed from the store's change history, regardless of
which study's refresh merged the changes.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from chartreach.analyses.cohort import (
    get_cohort_keys,
    get_track_features,
    join_features,
)
from chartreach.analyses.entries import SALT_COLUMNS, filter_year
from chartreach.analyses.quality import join_results
from chartreach.analyses.sql_questions import JOINED_TABLE_QUESTIONS
from chartreach.operators.joins import can_broadcast, join_lookup
from chartreach.parallelism import run_concurrently
from chartreach.plans.answers import to_long_format, read_answers
from chartreach.plans.layout import StudyFolder
from chartreach.plans.merging import (
    CHART_RULES,
    FEATURE_RULES,
    UNDATED,
    UpsertTable,
    month_partition,
)
from chartreach.sources.delimited import write_csv
from chartreach.sources.filesystem import InputError, Journal, join_path
from chartreach.sources.scratch import (
    MeasuredTable,
    materialize_with_stats,
    scratch_scope,
)
from chartreach.sources.stored import PARTITION, StoredTable
from chartreach.study import DEFAULT_STUDY, Study

_TRACK_MONTH = ["track_id", "month"]


class ChartStore:
    """The chart and feature tables shared by all studies in a folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.charts = UpsertTable(spark, join_path(path, "charts"), CHART_RULES)
        self.features = UpsertTable(spark, join_path(path, "features"), FEATURE_RULES)

    def exists(self) -> bool:
        return self.charts.stored.exists() and self.features.stored.exists()

    def load(
        self, charts: DataFrame, features: DataFrame, afresh: bool = False
    ) -> None:
        """Load both exports. Overwriting existing tables discards their corrections, so it requires ``afresh``."""
        if self.exists() and not afresh:
            raise InputError(
                f"{self.path} holds tables already; refresh to add a study, or load afresh"
            )
        run_concurrently(
            self.spark,
            [lambda: self.charts.load(charts), lambda: self.features.load(features)],
        )

    def merge(self, chart_updates: DataFrame, feature_updates: DataFrame) -> None:
        merge_tasks = [
            lambda: self.charts.merge(chart_updates),
            lambda: self.features.merge(feature_updates),
        ]
        run_concurrently(self.spark, merge_tasks)

    def version(self) -> dict:
        return {
            "charts": self.charts.stored.version(),
            "features": self.features.stored.version(),
        }


class MaintainedStudy:
    """A materialized joined table, incrementally maintained to match a full rebuild from the store."""

    def __init__(self, spark: SparkSession, path: str, study: Study = DEFAULT_STUDY):
        self._spark = spark
        self.study = study
        self.store = ChartStore(spark, path)
        self.joined = StoredTable(spark, join_path(path, "joined", study.slug))
        self._members = StoredTable(spark, join_path(path, "members", study.slug))
        self._reflected = Journal(spark, join_path(path, "reflected", study.slug))

    def is_current(self) -> bool:
        return self._reflected.latest() == self.store.version()

    def read(self) -> DataFrame:
        """Read the joined table, raising ``InputError`` if it is out of date with the store."""
        if not self.is_current():
            raise InputError(
                f"The study {self.study.slug} is behind the tables in {self.store.path}; refresh it"
            )
        return self.joined.read()

    def refresh(self, chart_updates: DataFrame, feature_updates: DataFrame) -> None:
        self.store.merge(chart_updates, feature_updates)
        self.catch_up()

    def catch_up(self) -> None:
        """Build the study in full, or apply the store's changes since the last refresh, without modifying the store.

        The refresh is idempotent and the version is recorded last, so an interrupted run is safe to retry.
        """
        store_version = self.store.version()
        applied_version = self._reflected.latest()
        if store_version == applied_version:
            return
        with scratch_scope():
            if applied_version and all(
                applied_version[table]["edition"] == store_version[table]["edition"]
                for table in store_version
            ):
                chart_changes = self.store.charts.changes_after(
                    applied_version["charts"]["batch"]
                )
                self._apply(
                    chart_changes,
                    self.store.features.changes_after(
                        applied_version["features"]["batch"]
                    ),
                )
            else:
                self._prepare_all()
        self._reflected.add(store_version)

    def _prepare_all(self) -> None:
        charts = self._year_rows()
        members = materialize_with_stats(get_cohort_keys(charts, self.study), "cohort")
        self.joined.overwrite(
            _with_month_partition(
                join_features(
                    charts, get_track_features(members, self.store.features.read())
                )
            )
        )
        self._members.overwrite(members.rows)

    def _apply(self, chart_changes: DataFrame, feature_changes: DataFrame) -> None:
        """Recompute the affected track-months: one per chart change, and all for new members or changed features.

        A correction preserves its row's day and region, so it never removes a track from the cohort or from a month.
        """
        members = self._members.read()
        new_members = materialize_with_stats(
            get_cohort_keys(chart_changes, self.study).join(
                members, "track_id", "left_anti"
            ),
            "newcomers",
        )
        updated_members = members.join(
            feature_changes.selectExpr("id AS track_id"), "track_id", "left_semi"
        )
        full_refresh_tracks = materialize_with_stats(
            updated_members.union(new_members.rows), "tracks"
        )

        affected_keys = _track_months(filter_year(chart_changes, self.study)).join(
            members, "track_id", "left_semi"
        )
        if full_refresh_tracks.count:
            full_refresh_keys = _track_months(self._year_rows()).join(
                full_refresh_tracks.rows, "track_id", "left_semi"
            )
            affected_keys = affected_keys.union(full_refresh_keys).distinct()
        self._prepare_again(
            materialize_with_stats(affected_keys, "touched"),
            members.union(new_members.rows),
        )
        if new_members.count:
            self._members.append(new_members.rows, self._members.last_batch() + 1)
            self._members.consolidate()

    def _prepare_again(self, affected_keys: MeasuredTable, members: DataFrame) -> None:
        """Rebuild the affected rows. If the keys are too large to broadcast, rebuilding whole months is cheaper than a shuffle."""
        months = [
            row["month"]
            for row in affected_keys.rows.select("month").distinct().collect()
        ]
        if not months:
            return
        if not can_broadcast(affected_keys):
            track_features = get_track_features(
                materialize_with_stats(members, "cohort"), self.store.features.read()
            )
            self.joined.replace_partitions(
                _with_month_partition(
                    join_features(self._year_rows(months), track_features)
                ),
                months,
            )
            return
        tracks = materialize_with_stats(
            affected_keys.rows.select("track_id").distinct(), "tracks"
        )
        charts = self._year_rows(months).withColumn("month", month_partition("day"))
        affected_charts = join_lookup(
            charts, affected_keys, _TRACK_MONTH, "left_semi", SALT_COLUMNS
        )
        rebuilt_rows = join_features(
            affected_charts, get_track_features(tracks, self.store.features.read())
        )
        existing_rows = self.joined.read(months).withColumn(
            "month", month_partition("chart_date")
        )
        unchanged_rows = join_lookup(
            existing_rows, affected_keys, _TRACK_MONTH, "left_anti", SALT_COLUMNS
        ).drop("month")
        self.joined.replace_partitions(
            _with_month_partition(unchanged_rows.unionByName(rebuilt_rows)), months
        )

    def _year_rows(self, months: Collection[str] | None = None) -> DataFrame:
        year_partitions = [
            UNDATED,
            *(f"{self.study.year}-{month:02d}" for month in range(1, 13)),
        ]
        return filter_year(
            self.store.charts.keyed_rows(months or year_partitions), self.study
        )


class Publication:
    """A study's four results as CSV folders, with a record of the store version they were computed from."""

    def __init__(self, materialized_study: MaintainedStudy, path: str):
        self._maintained = materialized_study
        self._spark = materialized_study.store.spark
        self._folder = StudyFolder(path)
        self._record = Journal(self._spark, self._folder.stage_journal("publication"))

    def is_finished(self) -> bool:
        return bool(self._record.latest())

    def is_current(self) -> bool:
        return self._record.latest() == self._version()

    def publish(self) -> None:
        """Refresh the study and write its results, unless they are already up to date."""
        if self.is_current():
            return
        version = self._version()
        self._maintained.catch_up()
        results = JOINED_TABLE_QUESTIONS.answer(self._maintained.read()).items()
        self._record.add({})
        run_concurrently(
            self._spark,
            [partial(write_csv, df, self._folder.result(name)) for name, df in results],
        )
        self._record.add(version)

    def numbers(self) -> DataFrame:
        return to_long_format(read_answers(self._spark, self._folder))

    def _version(self) -> dict:
        return {
            "study": self._maintained.study.slug,
            **self._maintained.store.version(),
        }


def republish(
    store: ChartStore,
    studies: Sequence[Study],
    chart_updates: DataFrame,
    feature_updates: DataFrame,
    output: str,
) -> DataFrame:
    """Publish every study before and after the updates, and return each metric's ``old_value`` and ``new_value``.

    Results are written to ``<output>/<study>/before`` and ``after``. A completed ``before`` publication is never
    overwritten, so retrying an interrupted run with the same output path compares the same two states.
    """
    spark = store.spark
    studies_by_slug = {
        study.slug: MaintainedStudy(spark, store.path, study) for study in studies
    }
    before, after = (
        [
            Publication(materialized_study, join_path(output, slug, name))
            for slug, materialized_study in studies_by_slug.items()
        ]
        for name in ("before", "after")
    )
    run_concurrently(
        spark,
        [
            publication.publish
            for publication in before
            if not publication.is_finished()
        ],
    )
    store.merge(chart_updates, feature_updates)
    run_concurrently(spark, [publication.publish for publication in after])

    def compare_publications(
        materialized_study: MaintainedStudy, old: Publication, new: Publication
    ) -> DataFrame:
        status = (
            when(col("first_only"), "removed")
            .when(col("second_only"), "added")
            .otherwise("kept")
        )
        comparison = join_results(
            old.numbers(), new.numbers(), "old_value", "new_value"
        )
        study_columns = lit(materialized_study.study.year).alias("year"), lit(
            materialized_study.study.origin
        ).alias("study")
        return comparison.select(*study_columns, "*", status.alias("status")).drop(
            "first_only", "second_only"
        )

    return reduce(
        DataFrame.union,
        map(compare_publications, studies_by_slug.values(), before, after),
    )


def _track_months(rows: DataFrame) -> DataFrame:
    return rows.select("track_id", month_partition("day").alias("month")).distinct()


def _with_month_partition(joined: DataFrame) -> DataFrame:
    return joined.withColumn(PARTITION, month_partition("chart_date"))
