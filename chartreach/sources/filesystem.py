"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from itertools import product

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64


class InputError(Exception):
    """Raised when a job receives an invalid path or parameter."""


def join_path(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve_filesystem(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def require_input(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise InputError(f"Input not found: {path}")


def require_disjoint_paths(
    spark: SparkSession, inputs: Iterable[str], outputs: Iterable[str]
) -> None:
    """Raise ``InputError`` if an output would overwrite an input or be read as part of one."""
    for source, target in product(inputs, outputs):
        source_prefix, target_prefix = (
            join_path(qualify_path(spark, path), "") for path in (source, target)
        )
        if source_prefix.startswith(target_prefix) or target_prefix.startswith(
            source_prefix
        ):
            raise InputError(f"The output {target} overlaps the input {source}")


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if the folder is missing."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def folder_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_json(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: dict) -> None:
    """Atomically create a small JSON file. An existing file is never overwritten."""
    folder, _, name = path.rpartition("/")
    fs, hadoop_path = _resolve_filesystem(spark, path)
    _, temp_path = _resolve_filesystem(
        spark, join_path(folder, f".{name}.{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job")


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List ``path``, ``length`` and ``modificationTime`` for all data files under ``paths`` without reading them."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
        .drop("content")
    )


def listing_digest(spark: SparkSession, paths: Sequence[str]) -> str | None:
    """Hash the path, size and mtime of all data files under ``paths``. Return None if any path is missing."""
    if not all(exists(spark, path) for path in paths):
        return None
    file_count, digest = (
        list_files(spark, paths).agg(count("*"), bit_xor(xxhash64("*"))).first()
    )
    return f"{file_count}:{digest}"


class OwnedFolder:
    """A uniquely named folder created under ``parent``, which its creator can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = join_path(parent, self.name)
        self._system, self._location = _resolve_filesystem(spark, self.path)
        if not self._system.mkdirs(self._location):
            raise OSError(f"Cannot create {self.path}")

    def remove(self) -> None:
        self._system.delete(self._location, True)


class TemporaryFolder(OwnedFolder):
    """A new folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, prefix)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        super().remove()
        self._system.cancelDeleteOnExit(self._location)


class Journal:
    """An append-only log of sequentially numbered JSON files. The latest record holds the current state."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._length = 0
        self.catch_up()

    def latest(self) -> dict | None:
        self.catch_up()
        return (
            read_json(self._spark, self._path(self._length)) if self._length else None
        )

    def add(self, record: dict) -> None:
        """Append a record after the last one seen. This fails if another writer has appended since."""
        create_json(self._spark, self._path(self._length + 1), record)
        self._length += 1

    def catch_up(self) -> None:
        """Find the latest record by exponential search, since a long-running stream writes too many files to list."""
        step = 1
        while step:
            if exists(self._spark, self._path(self._length + step)):
                self._length += step
                step *= 2
            else:
                step //= 2

    def _path(self, sequence_number: int) -> str:
        return join_path(self._folder, f"{sequence_number:012d}.json")
