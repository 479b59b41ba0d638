"""Utilities for applying vectorized functions to a text column and splitting text into words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from chartreach.llm.arrays import RaggedArray, slice_by_size

# Bytes of text a task processes at a time. A single text larger than this is not split.
CHUNK_BYTES = 2 * 1024 * 1024


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_id_and_text(documents_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitized ``text`` to avoid name collisions with an operator's own columns."""
    return documents_df.select(
        col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )


def make_unique_column_name(columns: Iterable[str], name: str) -> str:
    """Append underscores to ``name`` until it doesn't collide with any of ``columns``."""
    existing_names = {column.lower() for column in columns}
    while name in existing_names:
        name += "_"
    return name


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), chunk_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column, which must not contain nulls."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], chunk_bytes):
            yield batch[chunk]
            # Arrow's memory pool would otherwise retain freed memory, which NumPy cannot reuse.
            pa.default_memory_pool().release_unused()


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF. It receives chunks of complete, non-null texts."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = split_batches([pa.record_batch({"text": texts})], chunk_bytes)
        return pa.concat_arrays([func(chunk["text"]) for chunk in chunks])

    # Mark the UDF nondeterministic so the optimizer doesn't evaluate it twice when filtering on its result.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()(
        sanitized_text()
    )


def as_struct(columns: Mapping[str, np.ndarray | pa.Array]) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts.

    ``ids`` has one row per text, holding its words as indices into ``vocabulary``. ``starts`` and ``stops``
    are each word's byte offsets in the concatenated texts.
    """

    vocabulary: pa.Array
    ids: RaggedArray
    starts: np.ndarray
    stops: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace (space and U+0009 to U+000D)."""
    text_bytes = RaggedArray.from_strings(texts)
    in_word = (text_bytes.values != 0x20) & (
        (text_bytes.values < 0x09) | (text_bytes.values > 0x0D)
    )
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_bytes.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    words = (
        RaggedArray.from_lengths(text_bytes.values[in_word], stops - starts)
        .to_strings()
        .dictionary_encode()
    )
    return TokenizedTexts(
        words.dictionary,
        RaggedArray(words.indices.to_numpy(), starts.searchsorted(text_bytes.offsets)),
        starts,
        stops,
    )


def to_code_points(strings: pa.Array) -> RaggedArray:
    joined = RaggedArray.from_strings(strings).values.tobytes().decode()
    return RaggedArray.from_lengths(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"),
        pc.utf8_length(strings).to_numpy(),
    )


def is_letter(code_points: np.ndarray) -> np.ndarray:
    return np.strings.isalpha(code_points.view("<U1"))


def string_hashes(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(strings)
    )
