"""Shared infrastructure for streaming jobs: file source, checkpointing and table upserts."""

from __future__ import annotations

import json
import re
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from chartreach.schemas import TABLES
from chartreach.sources.deliveries import parse_deliveries, validate_file_sizes
from chartreach.sources.exports import file_id
from chartreach.sources.filesystem import (
    InputError,
    Journal,
    is_file,
    join_path,
    qualify_path,
    require_input,
)
from chartreach.sources.stored import KeyedTable
from chartreach.sources.tables import is_parquet

FILES_PER_BATCH = 10_000
POLL_SECONDS = 1

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
# State is unbounded without a watermark, so keep it on disk and use changelog checkpointing.
DISK_STATE_STORE = {
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_start_lock = threading.Lock()


def stream_input(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream existing and new files from ``path``: Parquet if it ends in ``.parquet``, otherwise quoted CSV.

    CSV is parsed with the same grammar as in batch jobs, but each file is read whole, so keep file sizes moderate.
    """
    require_input(spark, path)
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    source_path = path
    if is_file(spark, path):
        # The file source requires a directory or glob, so build a glob that matches only this file.
        parent_dir, _, file_name = re.sub(
            r"([\\*?\[\]{},])", r"\\\1", qualify_path(spark, path)
        ).rpartition("/")
        source_path = f"{parent_dir}/{{{file_name}}}"
    if is_parquet(path):
        return reader.schema(schema).parquet(source_path)
    validate_file_sizes(spark, path)
    files_df = reader.text(source_path, wholetext=True).select(
        file_id(), make_valid_utf8("value").alias("body")
    )
    return parse_deliveries(files_df, schema=schema).select(*schema.names)


class StreamJob(ABC):
    """A streaming job that stores its output and checkpoints in one directory and resumes from them on restart.

    If ``expire_after`` is set, files written by this run are deleted once unreferenced for that many seconds.
    """

    # Name of the declared table that defines the input schema.
    source = "charts"

    def __init__(
        self, spark: SparkSession, folder: str, expire_after: float | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.expire_after = expire_after

    def parameters(self) -> dict:
        """Return the JSON-serializable parameters that affect the results. They must match for the job to resume."""
        return {"job": type(self).__name__}

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last committed batch."""

    def start(
        self,
        path: str,
        interval: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> list[StreamingQuery]:
        """Start queries that process the files available at ``path`` and stop, or poll every ``interval`` if set."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        stream = stream_input(self.spark, path, TABLES[self.source], files_per_batch)
        self._require_same_parameters()
        writers = self.writers(stream)
        with _start_lock, _use_rocksdb_state_store(
            self.spark
        ), ExitStack() as on_failure:
            queries = []
            for name, writer in writers.items():
                checkpoint = join_path(self.folder, "checkpoints", name)
                queries.append(
                    writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                )
                on_failure.callback(queries[-1].stop)
            on_failure.pop_all()
        return queries

    def run(
        self,
        path: str,
        interval: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> DataFrame:
        """Start the job, await termination and return its result. If any query fails, all are stopped."""
        queries = self.start(path, interval, files_per_batch)
        try:
            running = queries
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(POLL_SECONDS)
                ]
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def _require_same_parameters(self) -> None:
        journal = Journal(self.spark, join_path(self.folder, "parameters"))
        saved = journal.latest()
        current = json.loads(json.dumps(self.parameters()))
        if saved is None:
            journal.add(current)
        elif mismatched := [
            name
            for name in {**saved, **current}
            if saved.get(name) != current.get(name)
        ]:
            raise InputError(
                f"{self.folder} was started with another {' and '.join(mismatched)}; use a new folder"
            )


class AggregateJob(StreamJob):
    """A streaming aggregation whose updated rows are upserted into a table after each micro-batch.

    Spark's state store holds the running aggregates. A batch replayed after a restart begins from the same state
    and upserts the same rows, so nothing is lost or double-counted.
    """

    key: tuple[str, ...]

    @cached_property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            join_path(self.folder, "table"),
            self.key,
            expire_after=self.expire_after,
        )

    @abstractmethod
    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Aggregate the stream to one row per key."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        updates_df = self.aggregate(stream)
        self.table.create_if_missing(updates_df.schema)
        return {
            "table": updates_df.writeStream.outputMode("update").foreachBatch(
                lambda df, _: self.table.upsert(df)
            )
        }

    def result(self) -> DataFrame:
        return self.table.read()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this context, unless a state store provider is already configured.

    Queries copy the configuration when they start, so the shared session's settings are restored on exit.
    """
    provider = spark.conf.get(STATE_STORE_SETTING, None)
    added_keys = (
        []
        if provider
        else [key for key in DISK_STATE_STORE if spark.conf.get(key, None) is None]
    )
    for key in added_keys:
        spark.conf.set(key, DISK_STATE_STORE[key])
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)
