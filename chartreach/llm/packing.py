"""Pack documents into training sequences using best-fit decreasing (Ding et al., ICML 2024).

A document is split only if it exceeds the context window, into full windows plus a remainder. Remainders are
bin-packed longest first, each into the open sequence with the smallest remaining capacity that fits it.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, inline, substring, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from chartreach.llm.texts import select_id_and_text
from chartreach.llm.tokens import END_OF_DOCUMENT, TOKEN_ID_DTYPE, TextEncoder
from chartreach.llm.workers import WorkerCachedObject
from chartreach.parallelism import shuffle_partitions

_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
    }
)
_TOKENS_PER_BATCH = 512 * 1024


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    Remainders are packed ``pool_size`` at a time, so a task buffers at most ``pool_size * window`` token ids.
    """

    window: int = 2048
    end_id: int = END_OF_DOCUMENT
    pad_id: int = 0
    pool_size: int = 8192

    def __post_init__(self) -> None:
        if self.window < 1 or self.pool_size < 1:
            raise ValueError("The window and the pool size must be positive")


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


class OpenWindows:
    """Segment tree of partially filled windows, with one leaf per remaining capacity.

    Each node stores the largest capacity of any window in its subtree, or 0 if there is none.
    """

    def __init__(self, window: int):
        self._first_leaf = 1 << window.bit_length()
        self._largest = [0] * (2 * self._first_leaf)
        self._with_capacity: dict[int, list[int]] = defaultdict(list)

    def add(self, window_index: int, capacity: int) -> None:
        self._with_capacity[capacity].append(window_index)
        self._update(capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length`` and return its index and capacity, or None if no window fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node if self._largest[2 * node] >= length else 2 * node + 1
        capacity = node - self._first_leaf
        window_index = self._with_capacity[capacity].pop()
        self._update(capacity)
        return window_index, capacity

    def _update(self, capacity: int) -> None:
        node = self._first_leaf + capacity
        self._largest[node] = capacity if self._with_capacity[capacity] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(lengths: Sequence[int], window: int) -> list[list[int]]:
    """Bin-pack ``lengths`` and return the item indices in each window. Lengths must be between 1 and ``window``."""
    windows: list[list[int]] = []
    open_windows = OpenWindows(window)
    for item_index in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        window_index, capacity = open_windows.take_tightest(lengths[item_index]) or (
            len(windows),
            window,
        )
        if window_index == len(windows):
            windows.append([])
        windows[window_index].append(item_index)
        open_windows.add(window_index, capacity - lengths[item_index])
    return windows


def pack_sequences(
    documents: DataFrame, tokenizer_path: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and pack documents, returning ``sequence_id``, ``n_tokens``, ``token_ids`` and ``pieces`` per sequence.

    ``token_ids`` holds little-endian unsigned 32-bit ids, padded to the window size unless ``n_tokens`` is a power
    of two. The end-of-document token is appended to every document, so a null or empty text yields only that token.
    Each row is a separate document, even if its ``doc_id`` is null or duplicated. Other columns are ignored, and
    empty input produces no sequences.

    Documents are hash-partitioned, so each pool reflects the corpus's length distribution regardless of input
    order. Sequence ids are unique but not consecutive, and a retried task produces the same sequences. The input
    is counted first, so pass a materialized table to avoid recomputing it.
    """
    encoder = WorkerCachedObject(documents.sparkSession, TextEncoder(tokenizer_path))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _fill_windows(
            encoder.get().documents(batches, config.end_id), config
        )
        sequences_with_ids = enumerate(sequences, TaskContext.get().partitionId() << 32)
        rows = (
            _build_sequence_row(sequence_id, pieces, config)
            for sequence_id, pieces in sequences_with_ids
        )
        while batch_rows := list(
            islice(rows, math.ceil(_TOKENS_PER_BATCH / config.window))
        ):
            yield pa.RecordBatch.from_pylist(batch_rows, _SEQUENCE_SCHEMA)

    # Leave 10% headroom so that variance in partition size doesn't leave a task with a small second pool.
    num_pools = math.ceil(documents.count() / (0.9 * config.pool_size))
    num_partitions = min(max(num_pools, 1), shuffle_partitions(documents.sparkSession))
    row_hash = xxhash64("doc_id", "text")
    partitioned = (
        select_id_and_text(documents)
        .repartition(num_partitions, row_hash)
        .sortWithinPartitions(row_hash, "doc_id", "text")
    )
    return partitioned.mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with the CRC-32 of its token ids as stored in the sequence.

    ``start`` is the piece's token offset in its document, and ``offset`` is its token offset in the sequence.
    """
    piece_bytes = substring(
        "token_ids",
        TOKEN_ID_DTYPE.itemsize * col("offset") + 1,
        TOKEN_ID_DTYPE.itemsize * col("length"),
    )
    return sequences.select("sequence_id", "token_ids", inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        crc32(piece_bytes).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def _fill_windows(
    documents: Iterable[tuple[int | None, np.ndarray]], config: PackingConfig
) -> Iterator[list[Piece]]:
    pool: list[Piece] = []
    for doc_id, token_ids in documents:
        remainder_start = len(token_ids) - len(token_ids) % config.window
        for start in range(0, remainder_start, config.window):
            yield [
                Piece(
                    doc_id,
                    start,
                    len(token_ids),
                    token_ids[start : start + config.window],
                )
            ]
        if remainder_start < len(token_ids):
            pool.append(
                Piece(
                    doc_id,
                    remainder_start,
                    len(token_ids),
                    token_ids[remainder_start:].copy(),
                )
            )
        if len(pool) == config.pool_size:
            yield from _pack_pool(pool, config.window)
            pool = []
    yield from _pack_pool(pool, config.window)


def _pack_pool(pool: Sequence[Piece], window: int) -> Iterator[list[Piece]]:
    for piece_indices in best_fit_decreasing(
        [len(piece.ids) for piece in pool], window
    ):
        yield [pool[i] for i in piece_indices]


def _build_sequence_row(
    sequence_id: int, pieces: Sequence[Piece], config: PackingConfig
) -> dict:
    token_ids = np.full(config.window, config.pad_id, TOKEN_ID_DTYPE)
    piece_metadata, num_tokens = [], 0
    for piece in pieces:
        token_ids[num_tokens : num_tokens + len(piece.ids)] = piece.ids
        piece_metadata.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, num_tokens)
        )
        num_tokens += len(piece.ids)
    output_ids = token_ids[:num_tokens] if num_tokens.bit_count() == 1 else token_ids
    return {
        "sequence_id": sequence_id,
        "n_tokens": num_tokens,
        "token_ids": output_ids.tobytes(),
        "pieces": piece_metadata,
    }
