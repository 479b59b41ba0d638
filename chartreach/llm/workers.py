"""Helpers for Spark tasks: per-worker caching of bounded-size models, and file I/O on shared storage."""

from __future__ import annotations

import pickle
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Generic, TypeVar
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from chartreach.sources.filesystem import InputError, list_names, qualify_path

T = TypeVar("T")


class WorkerCachedObject(Generic[T]):
    """A broadcast object that each Python worker deserializes once and reuses across tasks, with any cached state."""

    def __init__(self, spark: SparkSession, value: T):
        # A plain broadcast would pickle the object's class by reference, requiring executors to import it.
        self._slot = spark.sparkContext.broadcast([cloudpickle.dumps(value)])

    def get(self) -> T:
        cache = self._slot.value
        if isinstance(cache[0], bytes):
            cache[0] = pickle.loads(cache[0])
        return cache[0]


def require_empty_folder(spark: SparkSession, output_dir: str) -> str:
    """Return the fully qualified path of ``output_dir``, which must be missing or empty to prevent overwrites."""
    if list_names(spark, output_dir):
        raise InputError(f"The output {output_dir} exists already")
    return qualify_path(spark, output_dir)


def open_file(path: str) -> pa.NativeFile:
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file, so a retried task simply replaces its own output."""
    fs, fs_path = _resolve_filesystem(path)
    parent_dir, file_name = posixpath.split(fs_path)
    fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{file_name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1024 * 1024
    ) as stream:
        yield stream
    fs.move(temp_path, fs_path)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow filesystem and a path within it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + rest.lstrip("/")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
