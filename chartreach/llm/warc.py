"""Read and write WARC (ISO 28500) files on shared storage, with one row per record.

A record consists of a ``header`` (the text from the version line through the last field) and a binary ``block``.
Reads and writes are streamed, so a task holds one batch of records in memory rather than a whole file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, regexp_extract, rtrim, zeroifnull

from chartreach.llm.workers import create_file, require_empty_folder, open_file
from chartreach.sources.filesystem import list_files, require_input

RECORD_SCHEMA = "header string, block binary"
GZIP_MAGIC = b"\x1f\x8b"
BATCH_BYTES = 4 * 1024 * 1024
# Longer headers are treated as corrupt.
MAX_HEADER_BYTES = 1024 * 1024

_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_FOLDING = re.compile(r"\r?\n[ \t]+")
_FIELD = re.compile(r"^([^\s:]+):(.*)$", re.MULTILINE)


class Record(NamedTuple):
    header: str | None
    block: bytes | None


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or is not a valid sequence of WARC records."""


def header_field(name: str) -> Column:
    """Extract the first value of field ``name`` (case-insensitive) from ``header``, or null if missing or empty."""
    value = regexp_extract("header", rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return nullif(rtrim(value), lit(""))


def parse_fields(header: str) -> list[tuple[str, str]]:
    """Parse a WARC or HTTP header into ordered (name, value) pairs, unfolding continuation lines."""
    return [
        (name, value.strip())
        for name, value in _FIELD.findall(_FOLDING.sub(" ", header))
    ]


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> Record:
    """Build a record from the non-empty ``fields``, adding the block digest and content length."""
    lines = [
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in fields
        if value
    ]
    lines += [
        f"WARC-Block-Digest: {digest(block)}",
        f"Content-Length: {len(block)}",
        "",
    ]
    return Record("WARC/1.1\r\n" + "\r\n".join(lines), block)


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    for batch in batches:
        for header, block in zip(batch["header"], batch["block"]):
            yield Record(header.as_py(), block.as_py())


def batch_records(records: Iterable[Record]) -> Iterator[pa.RecordBatch]:
    def to_record_batch(rows: list[Record]) -> pa.RecordBatch:
        return pa.record_batch(
            list(zip(*rows)), pa.schema({"header": pa.string(), "block": pa.binary()})
        )

    buffer, buffer_size = [], 0
    for record in records:
        buffer.append(record)
        buffer_size += len(record.header) + len(record.block)
        if buffer_size >= BATCH_BYTES:
            yield to_record_batch(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield to_record_batch(buffer)


def write_archive(
    records_df: DataFrame, output_dir: str, compression_level: int = 1
) -> int:
    """Write one ``.warc.gz`` file per task to a new directory and return the number of records written.

    Each record is a separate gzip member, as expected by tools that seek by offset. Rows with a null header are
    dropped, and null blocks are treated as empty.
    """
    output_path = require_empty_folder(records_df.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        count = 0
        with create_file(
            f"{output_path}/part-{TaskContext.get().partitionId():08d}.warc.gz"
        ) as stream:
            for count, (header, block) in enumerate(
                iter_records(chain([first_batch], batches)), 1
            ):
                compressor = zlib.compressobj(compression_level, wbits=_GZIP_FORMAT)
                stream.write(
                    compressor.compress(
                        b"".join([header.encode(), b"\r\n", block, b"\r\n\r\n"])
                    )
                    + compressor.flush()
                )
        yield pa.record_batch({"records": [count]})

    cleaned_df = records_df.where(col("header").isNotNull()).selectExpr(
        "header", "coalesce(block, X'') AS block"
    )
    return (
        cleaned_df.mapInArrow(write_partition, "records long")
        .agg(zeroifnull(F.sum("records")))
        .first()[0]
    )


def read_archive(
    spark: SparkSession, path: str, skip_damage: bool = False
) -> DataFrame:
    """Read records from a WARC file, or from all files under a directory. Each file may be plain or gzipped.

    A corrupt file fails the job with an error naming the file. With ``skip_damage``, the records before the
    corruption are returned and the rest of that file is skipped.
    """

    def read_file(uri: str) -> Iterator[Record]:
        with open_file(unquote(uri)) as file:
            stream = io.BufferedReader(file, BATCH_BYTES)
            try:
                yield from parse_records(
                    gzip.open(stream)
                    if stream.peek(2).startswith(GZIP_MAGIC)
                    else stream
                )
            except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
                if not skip_damage:
                    raise CorruptArchiveError(f"{uri}: {exc}") from exc

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batch_records(
            record
            for batch in batches
            for uri in batch["uri"].to_pylist()
            for record in read_file(uri)
        )

    require_input(spark, path)
    files_df = list_files(spark, [path]).select(col("_metadata.file_path").alias("uri"))
    return files_df.mapInArrow(read_partition, RECORD_SCHEMA)


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    while line := stream.readline(MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"Expected a version line, got {line[:40]!r}")
        header = bytearray()
        while line.rstrip(b"\r\n") and len(header) < MAX_HEADER_BYTES:
            header += line
            line = stream.readline(MAX_HEADER_BYTES)
        length_match = re.search(rb"(?i)\nContent-Length:[ \t]*([0-9]{1,10})\s", header)
        if length_match is None or line not in (b"\r\n", b"\n"):
            raise CorruptArchiveError("A header has no length or no end")
        if len(block := stream.read(int(length_match[1]))) < int(length_match[1]):
            raise CorruptArchiveError("A record is cut off")
        yield Record(header.decode(errors="replace"), block)
