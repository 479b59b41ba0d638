"""Streaming jobs that join a study cohort's chart rows to a static catalogue."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, bool_or, col, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from chartreach.analyses.audio import filter_complete_features
from chartreach.analyses.cohort import (
    aggregate_catalogue,
    aggregate_charts,
    join_features,
    scale_by_catalogue_count,
)
from chartreach.analyses.entries import (
    SALT_COLUMNS,
    filter_year,
    has_track_id,
    with_parsed_columns,
)
from chartreach.analyses.questions import (
    compute_regional_moments,
    track_region_aggregates,
    stream_correlations,
)
from chartreach.operators.joins import join_lookup
from chartreach.parallelism import run_concurrently
from chartreach.schemas import (
    CHART_COLUMNS,
    CHARTS,
    FEATURE_COLUMNS,
    JOINED,
    JOINED_COLUMNS,
    PROFILE_VALUES,
    STREAM_PREDICTORS,
    STYLE_VALUES,
    text_schema,
)
from chartreach.sources.filesystem import join_path
from chartreach.sources.scratch import (
    materialize,
    materialize_with_stats,
    scratch_scope,
)
from chartreach.sources.stored import StoredTable
from chartreach.sources.tables import small_table
from chartreach.streaming.job import StreamJob
from chartreach.study import DEFAULT_STUDY, Study

# Pending rows and the catalogue are sorted by track hash bucket, so scans can skip other buckets' Parquet pages.
TRACK_BUCKETS = 1024


class CohortJoin(StreamJob):
    """Incrementally maintains the joined table as the cohort grows.

    Rows for non-member tracks are buffered in a table and backfilled if the track enters the cohort. A
    stream-stream join would hold them in state instead, with all rows of a hot key in one task. The catalogue is
    parsed once per start. It and the pending rows are scanned only for new members, and only in their buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        features: DataFrame,
        study: Study = DEFAULT_STUDY,
        columns: Sequence[str] = JOINED_COLUMNS,
        expire_after: float | None = None,
    ):
        super().__init__(spark, folder, expire_after)
        self._study = study
        self._layout = StructType([JOINED[name] for name in columns])
        self._catalogue = materialize(
            _cluster_by_bucket(
                filter_complete_features(features.select(*FEATURE_COLUMNS))
            ),
            "tracks",
        )
        self.joined = StoredTable(spark, join_path(folder, "joined"), expire_after)
        self.waiting = StoredTable(spark, join_path(folder, "waiting"), expire_after)
        # Each member's complete catalogue rows, or a single ID-only row if it has none.
        self.members = StoredTable(spark, join_path(folder, "members"), expire_after)

    def parameters(self) -> dict:
        return {
            **super().parameters(),
            "study": self._study.slug,
            "choice of columns": self._layout.names,
        }

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        self.joined.create_if_missing(self._layout)
        self.waiting.create_if_missing(
            text_schema([*CHART_COLUMNS, "track_id"]).add("bucket", "integer")
        )
        self.members.create_if_missing(self._catalogue.drop("bucket").schema)
        charts_df = filter_year(stream, self._study).select(*CHART_COLUMNS)
        return {"joined": charts_df.writeStream.foreachBatch(self.apply_batch)}

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch idempotently. Members are committed last, so a retry finds the same new members."""
        with scratch_scope():
            incoming_df = with_parsed_columns(batch_df, "track_id").where(
                has_track_id()
            )
            batch_members = materialize_with_stats(
                self._members_among(incoming_df), "members"
            )
            new_members = batch_members.where("is_new")
            buckets = [
                bucket
                for (bucket,) in new_members.rows.select(_track_bucket())
                .distinct()
                .collect()
            ]

            def filter_new_members(
                df: DataFrame, salt_columns: Sequence[str]
            ) -> DataFrame:
                pruned_df = df.where(col("bucket").isin(buckets)).drop("bucket")
                return join_lookup(
                    pruned_df, new_members, ["track_id"], "left_semi", salt_columns
                )

            new_df = filter_new_members(self._catalogue, STYLE_VALUES)
            existing_df = join_lookup(
                self.members.read(),
                batch_members,
                ["track_id"],
                "left_semi",
                STYLE_VALUES,
            )
            features = materialize_with_stats(
                existing_df.dropna(subset=STYLE_VALUES).unionByName(new_df), "described"
            )
            backfill_df = filter_new_members(self.waiting.read(), SALT_COLUMNS)
            joined_df = join_features(
                incoming_df.unionByName(backfill_df), features
            ).select(*self._layout.names)
            pending_df = join_lookup(
                incoming_df, batch_members, ["track_id"], "left_anti", SALT_COLUMNS
            )
            pending_df = pending_df.withColumn(
                "bucket", _track_bucket()
            ).sortWithinPartitions("bucket")

            writes = [
                lambda: self.joined.append(joined_df, batch_id),
                lambda: self.waiting.append(pending_df, batch_id),
            ]
            run_concurrently(self.spark, writes)
            self.members.append(
                new_members.rows.select("track_id").join(
                    features.rows, "track_id", "left"
                ),
                batch_id,
            )
        with scratch_scope():
            compact_pending = partial(
                self.waiting.consolidate, reduce=self._still_waiting
            )
            run_concurrently(self.spark, [self.joined.consolidate, compact_pending])
        self.members.consolidate()

    def result(self) -> DataFrame:
        return self.joined.read()

    def _member_ids(self) -> DataFrame:
        return self.members.read().select("track_id").distinct()

    def _members_among(self, incoming_df: DataFrame) -> DataFrame:
        """Return the batch's tracks that belong to the cohort, flagging new members with ``is_new``."""
        tracks_df = incoming_df.groupBy("track_id").agg(
            bool_or(self._study.in_origin()).alias("in_origin")
        )
        existing_df = self._member_ids().withColumn("is_new", lit(False))
        return (
            tracks_df.join(existing_df, "track_id", "left")
            .fillna({"is_new": True})
            .where("in_origin OR NOT is_new")
        )

    def _still_waiting(self, df: DataFrame) -> DataFrame:
        return _cluster_by_bucket(
            join_lookup(df, self._member_ids(), ["track_id"], "left_anti", SALT_COLUMNS)
        )


class RegionStatistics(StreamJob):
    """Maintains the results of questions 2 and 3 for a cohort whose ``track_id`` values are known in advance.

    Each batch is merged into a table of running moments per region. The batch is pre-aggregated by track
    before the join to the members' audio moments, which are computed from the catalogue once per start.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        features: DataFrame,
        members: DataFrame,
        study: Study = DEFAULT_STUDY,
        expire_after: float | None = None,
    ):
        super().__init__(spark, folder, expire_after)
        self._study = study
        self._counts, self._of_streams, audio_aggs = track_region_aggregates()
        self._audio = materialize(
            aggregate_catalogue(features, audio_aggs).join(
                members, "track_id", "left_semi"
            ),
            "audio",
        )
        self.table = StoredTable(spark, join_path(folder, "table"), expire_after)

    def parameters(self) -> dict:
        cohort_hash = self._audio.agg(bit_xor(xxhash64("track_id"))).first()[0]
        return {
            **super().parameters(),
            "study": self._study.slug,
            "cohort": cohort_hash,
        }

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        charts_df = filter_year(stream, self._study).select(
            "url", "chart_date", "region", "streams"
        )
        return {"table": charts_df.writeStream.foreachBatch(self.apply_batch)}

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the running moments, skipping batch IDs that are already committed."""
        if not self.table.exists() or batch_id > self.table.last_batch():
            with scratch_scope():
                self.table.overwrite(self._moments_with(batch_df), batch_id)

    def result(self) -> DataFrame:
        df = (
            self.table.read()
            if self.table.exists()
            else self._moments_with(small_table(self.spark, [], CHARTS))
        )
        means = (
            (col(f"{name}_sum") / col("cnt")).alias(STREAM_PREDICTORS[name])
            for name in PROFILE_VALUES
        )
        return df.select("region", "cnt", *means, *stream_correlations())

    def _moments_with(self, batch_df: DataFrame) -> DataFrame:
        sums = {f"{name}_sum": col(name) * col("cnt") for name in PROFILE_VALUES}
        track_stats_df = aggregate_charts(
            batch_df, ["region"], {**self._counts, **self._of_streams}
        )
        partials_df = scale_by_catalogue_count(
            track_stats_df.join(self._audio, "track_id"), self._counts
        ).withColumns(sums)
        if self.table.exists():
            partials_df = partials_df.unionByName(
                self.table.read(), allowMissingColumns=True
            )
        return compute_regional_moments(partials_df, ["cnt", *sums])


def _track_bucket() -> Column:
    return pmod(F.hash("track_id"), lit(TRACK_BUCKETS))


def _cluster_by_bucket(df: DataFrame) -> DataFrame:
    """Sort by track bucket, then by full-row hash so that a skewed bucket can span several tasks."""
    return df.withColumn("bucket", _track_bucket()).orderBy(
        "bucket", F.hash(*df.columns)
    )
