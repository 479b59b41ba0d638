"""Compact binary storage for token ids, in ascending ``doc_id`` order.

A folder contains ``tokens-*.pfor`` files, whose names sort in document order, and a Parquet ``manifest`` table
that lists them. Spark commits the manifest only after all tasks finish, so readers never see a partial corpus.

Each file consists of a header followed by these little-endian arrays:

=====================  ===========================================================================
documents              per document: its id (int64) and end token offset in the file (int64)
block index            per block of 256 tokens: minimum, first packed row, first exception (uint32)
packed rows            32 bytes each; w rows per block of bit width w, least significant bit first
exception positions    per outlier: its position in its block (uint8)
exception high bits    per outlier: the bits above its block's bit width (1, 2 or 4 bytes)
=====================  ===========================================================================
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from chartreach.llm.arrays import RaggedArray
from chartreach.llm.patched_blocks import (
    INDEX_ENTRY_DTYPE,
    PACKED_ROW_DTYPE,
    PatchedBlocks,
)
from chartreach.llm.texts import select_id_and_text
from chartreach.llm.tokens import END_OF_DOCUMENT, TextEncoder
from chartreach.llm.workers import (
    WorkerCachedObject,
    create_file,
    require_empty_folder,
    open_file,
)
from chartreach.operators.ranking import cumulative_counts
from chartreach.parallelism import shuffle_partitions
from chartreach.sources.filesystem import join_path, qualify_path
from chartreach.sources.tables import scan_parquet

MAGIC = b"PFORTOK1"
TOKENS_PER_FILE = 4 * 1024 * 1024

# Header fields: magic bytes, token count, byte size of an exception's high bits, and the five array lengths.
_HEADER_FORMAT = "<8s7Q"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("end", "<i8")])
_MANIFEST_FOLDER = "manifest"
_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        **dict.fromkeys(
            ("first_doc_id", "last_doc_id", "documents", "tokens", "bytes"), pa.int64()
        ),
    }
)


@dataclass(frozen=True)
class TokenFile:
    """Contents of one token file. Training jobs can read it with only NumPy, including from a memory map."""

    documents: np.ndarray
    tokens: PatchedBlocks

    @classmethod
    def of_documents(
        cls, documents: list[tuple[int, np.ndarray]], percentile: float
    ) -> TokenFile:
        doc_ids, token_ids = zip(*documents)
        doc_table = np.empty(len(documents), _DOCUMENT_DTYPE)
        doc_table["doc_id"], doc_table["end"] = doc_ids, np.cumsum(
            [len(doc_tokens) for doc_tokens in token_ids]
        )
        return cls(
            doc_table, PatchedBlocks.encode(np.concatenate(token_ids), percentile)
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> TokenFile:
        if len(content) < _HEADER_BYTES or content[: len(MAGIC)] != MAGIC:
            raise ValueError("Not a token file")
        _, token_count, high_bits_itemsize, *lengths = struct.unpack_from(
            _HEADER_FORMAT, content
        )
        dtypes = (
            _DOCUMENT_DTYPE,
            INDEX_ENTRY_DTYPE,
            PACKED_ROW_DTYPE,
            np.dtype(np.uint8),
            np.dtype(f"<u{high_bits_itemsize}"),
        )
        offsets = np.cumsum(
            [
                _HEADER_BYTES,
                *(dtype.itemsize * length for dtype, length in zip(dtypes, lengths)),
            ]
        )
        if offsets[-1] != len(content):
            raise ValueError(f"A token file of {offsets[-1]} bytes has {len(content)}")
        documents, *arrays = (
            np.frombuffer(content, *section)
            for section in zip(dtypes, lengths, offsets)
        )
        return cls(documents, PatchedBlocks(token_count, *arrays))

    def to_bytes(self) -> bytes:
        blocks = self.tokens
        exceptions = (blocks.exception_positions, blocks.exception_high_bits)
        arrays = (self.documents, blocks.index, blocks.packed_rows, *exceptions)
        header = struct.pack(
            _HEADER_FORMAT,
            MAGIC,
            blocks.count,
            blocks.exception_high_bits.itemsize,
            *map(len, arrays),
        )
        return b"".join([header, *(array.tobytes() for array in arrays)])

    def ids_of(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with ``doc_id``, decoding only the blocks it spans."""
        index = int(self.documents["doc_id"].searchsorted(doc_id))
        if index == len(self.documents) or self.documents["doc_id"][index] != doc_id:
            raise KeyError(doc_id)
        ends = self.documents["end"]
        return self.tokens.decode(
            int(ends[index - 1]) if index else 0, int(ends[index])
        )


def write_token_files(
    documents_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = END_OF_DOCUMENT,
    percentile: float = 95,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize each full text, append ``end_id``, and write the token ids to a new folder on shared storage.

    Null or empty text is encoded as just ``end_id``. Rows with a null ``doc_id`` cannot be ordered and are
    dropped. Rows with duplicate ids are all written, ordered by text. Files roll over at the first document
    boundary at or after ``tokens_per_file``, so documents are never split. Other columns are ignored, and empty
    input produces an empty manifest.
    """
    spark = documents_df.sparkSession
    output_dir = require_empty_folder(spark, folder)
    encoder = WorkerCachedObject(spark, TextEncoder(tokenizer_path))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_index, file_docs in enumerate(
            _batch_by_token_count(
                encoder.get().documents(batches, end_id), tokens_per_file
            )
        ):
            file_name = (
                f"tokens-{TaskContext.get().partitionId():08d}-{file_index:06d}.pfor"
            )
            token_file = TokenFile.of_documents(file_docs, percentile)
            with create_file(f"{output_dir}/{file_name}") as stream:
                bytes_written = stream.write(token_file.to_bytes())
            entry = (
                file_name,
                file_docs[0][0],
                file_docs[-1][0],
                len(file_docs),
                token_file.tokens.count,
                bytes_written,
            )
            yield pa.record_batch([[value] for value in entry], _MANIFEST_SCHEMA)

    texts_df = select_id_and_text(documents_df).where(col("doc_id").isNotNull())
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    sorted_df.mapInArrow(
        write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    ).write.parquet(join_path(output_dir, _MANIFEST_FOLDER))


def read_token_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ``file`` with its ``doc_id`` range, sizes and global token offset (``start``)."""
    manifest_df = scan_parquet(
        spark, join_path(folder, _MANIFEST_FOLDER), from_arrow_schema(_MANIFEST_SCHEMA)
    )
    cumulative_df = cumulative_counts(
        manifest_df.withColumn("count", col("tokens")), [], "file"
    )
    return cumulative_df.select(*manifest_df.columns, col("below").alias("start"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document with ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the document's global token offset. ``token_ids`` holds little-endian unsigned 32-bit ids.
    """
    input_dir = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_file(f"{input_dir}/{entry['file']}") as stream:
                token_file = TokenFile.from_bytes(stream.read())
            token_ids = RaggedArray(
                token_file.tokens.decode(),
                np.concatenate([[0], token_file.documents["end"]]),
            )
            doc_columns = {
                "doc_id": token_file.documents["doc_id"].copy(),
                "start": entry["start"] + token_ids.offsets[:-1],
            }
            yield pa.record_batch(
                {
                    **doc_columns,
                    "n_tokens": token_ids.lengths,
                    "token_ids": token_ids.to_binary(),
                }
            )

    files_df = (
        read_token_manifest(spark, folder)
        .select("file", "start")
        .repartition(shuffle_partitions(spark), "file")
    )
    return files_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, token_ids binary"
    )


def _batch_by_token_count(
    documents: Iterable[tuple[int, np.ndarray]], target_tokens: int
) -> Iterator[list[tuple[int, np.ndarray]]]:
    batch, token_count = [], 0
    for doc_id, token_ids in documents:
        batch.append((doc_id, token_ids))
        token_count += len(token_ids)
        if token_count >= target_tokens:
            yield batch
            batch, token_count = [], 0
    if batch:
        yield batch
