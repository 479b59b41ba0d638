"""Parquet tables with atomic commits, so an interrupted job cannot corrupt them.

Overwriting a Parquet directory with rows read from it loses data if the job fails midway. Instead, each write
goes to a new directory and is committed by one small journal record listing the active directories. Readers
see the snapshot from either before or after the commit. Concurrent writers are not supported.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from chartreach.operators.ranking import first_per_group
from chartreach.sources.filesystem import (
    InputError,
    Journal,
    OwnedFolder,
    folder_bytes,
    join_path,
    list_names,
)
from chartreach.sources.partitioned import parquet_writer
from chartreach.sources.tables import small_table

PARTITION = "part"
# The partition that holds appended batches, and all rows of an unpartitioned table.
APPENDED = ""
# Duplicate rows compress to almost nothing, so a file size limit alone would not bound a reader's work.
ROWS_PER_FILE = 5_000_000
# Compaction rewrites existing data only once later changes reach this fraction of its size in bytes.
REWRITE_SHARE = 0.25


class StoredTable:
    """A table that supports atomic partition overwrites and batch appends.

    Data written with a ``PARTITION`` column is partitioned by it. Partition values become directory names
    and are not read back, so they must be non-null strings of letters, digits and dashes.

    If ``expire_after`` is set, a directory written by this instance is deleted by the first commit at least that
    many seconds after it was superseded. Allow time for the longest read. Other runs' directories are never deleted.
    """

    def __init__(
        self, spark: SparkSession, path: str, expire_after: float | None = None
    ):
        self.spark = spark
        self.path = path
        self._journal = Journal(spark, join_path(path, "journal"))
        self._expire_after = expire_after
        self._own_folders: dict[str, OwnedFolder] = {}
        self._unused_since: dict[str, float] = {}

    def exists(self) -> bool:
        return self._journal.latest() is not None

    def create_if_missing(self, schema: StructType) -> None:
        if not self.exists():
            self.clear(schema)

    def clear(self, schema: StructType) -> None:
        self._journal.catch_up()
        self._start_over(schema, {}, -1)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (all by default). Later commits do not affect it."""
        state = self._state()
        selected = (
            folders
            for name, folders in state["folders"].items()
            if partitions is None or name in partitions
        )
        return self._scan(chain.from_iterable(selected), state)

    def read_apart(
        self, partitions: Collection[str] | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Read the given partitions (all by default) and the appended rows separately, from the same snapshot."""
        state = self._state()
        appended = state["folders"].pop(APPENDED, [])
        selected = (
            folders
            for name, folders in state["folders"].items()
            if partitions is None or name in partitions
        )
        return self._scan(chain.from_iterable(selected), state), self._scan(
            appended, state
        )

    def overwrite(self, df: DataFrame, batch_id: int = -1) -> None:
        """Create or replace the whole table. ``batch_id`` is the last batch included in ``df``."""
        self._journal.catch_up()
        self._start_over(df.drop(PARTITION).schema, self._write(df), batch_id)

    def replace_partitions(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Overwrite the given partitions with ``df``, leaving the files of other partitions untouched."""
        state = self._state()
        unchanged = {
            name: folders
            for name, folders in state["folders"].items()
            if name not in partitions
        }
        written = self._write(df)
        if unexpected := sorted(set(written) - set(partitions)):
            raise ValueError(
                f"Rows fall outside the partitions being replaced: {', '.join(unexpected)}"
            )
        self._commit({**state, "folders": {**unchanged, **written}})

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless its ID is already committed. ``df`` must not have a ``PARTITION`` column."""
        state = self._state()
        if batch_id > state["batch"]:
            folders = state["folders"].get(APPENDED, []) + self._write(df)[APPENDED]
            self._commit(
                {
                    **state,
                    "batch": batch_id,
                    "folders": {**state["folders"], APPENDED: folders},
                }
            )

    def consolidate(
        self,
        max_folders: int = 16,
        reduce: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Compact the appended directories. Call after each ``append``; ``reduce`` can drop obsolete rows.

        The newest directories are merged, stopping at the first one much larger than their combined size.
        The cost therefore scales with the size of the changes, and large directories are rarely rewritten.
        """
        state = self._state()
        folders = state["folders"].get(APPENDED, [])
        if len(folders) > max_folders:
            sizes = [self._bytes([folder]) for folder in folders]
            start = len(folders) - 2
            while start > 0 and sum(sizes[start:]) >= REWRITE_SHARE * sizes[start - 1]:
                start -= 1
            recent_df = self._scan(folders[start:], state)
            compacted = self._write(reduce(recent_df) if reduce else recent_df)[
                APPENDED
            ]
            self._commit(
                {
                    **state,
                    "folders": {
                        **state["folders"],
                        APPENDED: folders[:start] + compacted,
                    },
                }
            )

    def appended_share(self) -> float:
        """Return the ratio of appended bytes to partitioned bytes."""
        folders = self._state()["folders"]
        return self._bytes(folders.pop(APPENDED, [])) / max(
            self._bytes(chain.from_iterable(folders.values())), 1
        )

    def last_batch(self) -> int:
        return self._state()["batch"]

    def version(self) -> dict:
        """Return the ``edition``, which changes on every full overwrite, and the last appended ``batch`` ID."""
        state = self._state()
        return {"edition": state.get("edition"), "batch": state["batch"]}

    def folders(self) -> list[str]:
        """List the active directories, relative to the table's ``data`` directory."""
        return list(chain.from_iterable(self._state()["folders"].values()))

    def superseded_folders(self) -> list[str]:
        """List unreferenced directories, which a retention job can delete while no job is writing."""
        data_dir, written = join_path(self.path, "data"), set()
        for change_dir in list_names(self.spark, data_dir):
            written |= {
                f"{change_dir}/{name}" for name in self._partition_folders(change_dir)
            } or {change_dir}
        return [
            join_path(data_dir, folder)
            for folder in sorted(written - set(self.folders()))
        ]

    def _state(self) -> dict:
        state = self._journal.latest()
        if state is None:
            raise InputError(f"No table is stored at {self.path}")
        return state

    def _start_over(
        self, schema: StructType, folders: dict[str, list[str]], batch_id: int
    ) -> None:
        self._commit(
            {
                "schema": schema.jsonValue(),
                "folders": folders,
                "batch": batch_id,
                "edition": uuid.uuid4().hex,
            }
        )

    def _commit(self, state: dict) -> None:
        self._journal.add(state)
        active_dirs = {
            folder.partition("/")[0]
            for folder in chain.from_iterable(state["folders"].values())
        }
        now = time.monotonic()
        for change_dir in self._own_folders.keys() - active_dirs:
            if (
                now - self._unused_since.setdefault(change_dir, now)
                >= self._expire_after
            ):
                self._own_folders.pop(change_dir).remove()
                del self._unused_since[change_dir]

    def _scan(self, folders: Iterable[str], state: dict) -> DataFrame:
        schema = StructType.fromJson(state["schema"])
        paths = [join_path(self.path, "data", folder) for folder in folders]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else small_table(self.spark, [], schema)
        )

    def _bytes(self, folders: Iterable[str]) -> int:
        return sum(
            folder_bytes(self.spark, join_path(self.path, "data", folder))
            for folder in folders
        )

    def _write(self, df: DataFrame) -> dict[str, list[str]]:
        output = OwnedFolder(self.spark, join_path(self.path, "data"), "change")
        if self._expire_after is not None:
            self._own_folders[output.name] = output
        writer = parquet_writer(df, PARTITION) if PARTITION in df.columns else df.write
        writer.mode("append").option("maxRecordsPerFile", ROWS_PER_FILE).parquet(
            output.path
        )
        if PARTITION not in df.columns:
            return {APPENDED: [output.name]}
        return {
            name.partition("=")[2]: [f"{output.name}/{name}"]
            for name in self._partition_folders(output.name)
        }

    def _partition_folders(self, change_dir: str) -> list[str]:
        names = list_names(self.spark, join_path(self.path, "data", change_dir))
        return [name for name in names if name.startswith(f"{PARTITION}=")]


class KeyedTable:
    """A merge-on-read table with one current row per key, designed for frequent small upserts.

    Upserts write only the changed rows, and reads return the latest row per key. Above ``max_changes``
    directories, the newest are compacted, so a key never has more than that many versions.
    """

    _CHANGE = "change_number"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        max_changes: int = 16,
        expire_after: float | None = None,
    ):
        self._table = StoredTable(spark, path, expire_after)
        self._key = list(key)
        self._max_changes = max_changes

    def create_if_missing(self, schema: StructType) -> None:
        if not self._table.exists():
            self.clear(schema)

    def clear(self, schema: StructType) -> None:
        self._table.clear(StructType(list(schema)).add(self._CHANGE, "long"))

    def read(self) -> DataFrame:
        df = self._table.read()
        return (df if self._table.last_batch() <= 0 else self._newest(df)).drop(
            self._CHANGE
        )

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest row for each given key, filtering by key before deduplicating."""
        return self._newest(
            self._table.read().join(keys_df, self._key, "left_semi")
        ).drop(self._CHANGE)

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows idempotently. ``df`` must have at most one row per key."""
        self.create_if_missing(df.schema)
        change_number = self._table.last_batch() + 1
        self._table.append(
            df.withColumn(self._CHANGE, lit(change_number).cast("long")), change_number
        )
        self._table.consolidate(self._max_changes, self._newest)

    def _newest(self, df: DataFrame) -> DataFrame:
        return first_per_group(df, self._key, [desc(self._CHANGE)])
