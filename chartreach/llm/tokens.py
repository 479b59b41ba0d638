"""Encode text to token IDs using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from chartreach.llm.arrays import RaggedArray
from chartreach.llm.texts import iter_chunk_slices, split_batches, string_hashes

# Token IDs in binary columns are little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")
END_OF_DOCUMENT = 1
# Maximum total size of the words in each worker's token ID cache.
CACHE_BYTES = 12 * 1024 * 1024

_TOKENIZER_BATCH_BYTES = 16 * 1024
# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_ASCII_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION_OR_NEWLINE = np.isin(
    np.arange(256), list(b"\n" + string.punctuation.encode())
)
_PROBE_TEXT = (
    "a".join(string.punctuation)
    + " It's one of the  2024 tests, in a\nrow:\n\n naïve ΟΔΟΣ (x) 'll . \t 中文 end "
)

# Encodes an array of words and returns their token IDs in order, in any number of chunks.
WordEncoder = Callable[[pa.Array], Iterable[RaggedArray]]


def resolve_vocabulary_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)


class CachedWordEncoder:
    """Encodes texts word by word and caches the token IDs, since most words in a corpus repeat."""

    def __init__(self, max_bytes: int = CACHE_BYTES):
        self._max_bytes = max_bytes
        # Seed the cache with the empty string as a sentinel, so every lookup resolves to an entry.
        self._hold(
            pa.array([""]), RaggedArray.from_lengths(np.empty(0, TOKEN_ID_DTYPE), [0])
        )

    def encode(
        self, text: RaggedArray, split_points: np.ndarray, encode_uncached: WordEncoder
    ) -> RaggedArray:
        """Return token IDs for each row of UTF-8 ``text``. No token crosses a byte offset in ``split_points``."""
        is_boundary = np.zeros(len(text.values) + 1, bool)
        is_boundary[split_points] = is_boundary[text.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = RaggedArray(text.values, boundaries).to_strings().dictionary_encode()
        cache_rows = self._rows_of(words.dictionary, encode_uncached).take(
            words.indices.to_numpy()
        )
        token_ids = RaggedArray(
            cache_rows, boundaries.searchsorted(text.offsets)
        ).spelled_with(self._ids)
        while self._words.nbytes > self._max_bytes and len(self._words) > 1:
            self._forget_less_used_half()
        return token_ids

    def _rows_of(self, words: pa.Array, encode_uncached: WordEncoder) -> np.ndarray:
        """Return the cache row of each distinct word, encoding and inserting any cache misses.

        Words are looked up by hash and then compared by value to guard against collisions.
        """
        hashes = string_hashes(words)
        hash_order = hashes.argsort()
        positions = np.empty(len(words), np.int64)
        positions[hash_order] = self._sorted_hashes.searchsorted(hashes[hash_order])
        cache_rows = self._rows_by_hash.take(positions, mode="clip")
        misses = hash_order[
            pc.not_equal(self._words.take(cache_rows), words).to_numpy(
                zero_copy_only=False
            )[hash_order]
        ]

        cache_rows[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        self._ids = RaggedArray.stacked([self._ids, *encode_uncached(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        self._sorted_hashes = np.insert(
            self._sorted_hashes, positions[misses], hashes[misses]
        )
        self._rows_by_hash = np.insert(
            self._rows_by_hash, positions[misses], cache_rows[misses]
        )
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_rows] += 1
        return cache_rows

    def _forget_less_used_half(self) -> None:
        top_rows = np.argsort(-self._uses, kind="stable")[: len(self._words) // 2]
        self._hold(
            self._words.take(top_rows),
            RaggedArray(top_rows, np.arange(len(top_rows) + 1)).spelled_with(self._ids),
        )

    def _hold(self, words: pa.Array, token_ids: RaggedArray) -> None:
        hashes = string_hashes(words)
        self._words, self._ids, self._uses = (
            words,
            token_ids,
            np.zeros(len(words), np.int32),
        )
        self._sorted_hashes, self._rows_by_hash = np.sort(
            hashes
        ), hashes.argsort().astype(np.int32)


class TextEncoder:
    """Encodes texts to the same token IDs as the ``tokenizers`` library with ``add_special_tokens=False``.

    Special token strings in the input are treated as ordinary text. Most tokenizers encode words independently,
    so each distinct word only needs to be encoded once. This is checked by pre-tokenizing a probe text; if the
    check fails, texts are passed to the tokenizer unsplit.
    """

    def __init__(self, tokenizer_path: str, cache_bytes: int = CACHE_BYTES):
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = CachedWordEncoder(cache_bytes)
        self._safe_cuts = [
            finder
            for finder in (_find_spaces_before_words, _find_punctuation_after_letters)
            if self._is_safe(finder)
        ]

    def encode(self, texts: pa.Array, end_token_id: int | None = None) -> RaggedArray:
        """Return one row of token IDs per text, with ``end_token_id`` appended if given."""
        text_bytes = RaggedArray.from_strings(texts)
        split_points = np.concatenate(
            [
                text_bytes.offsets,
                *(finder(text_bytes.values) for finder in self._safe_cuts),
            ]
        )
        token_ids = self._memo.encode(text_bytes, split_points, self._encode_each)
        if end_token_id is None:
            return token_ids
        return RaggedArray.from_lengths(
            np.insert(token_ids.values, token_ids.offsets[1:], end_token_id),
            token_ids.lengths + 1,
        )

    def documents(
        self, batches: Iterable[pa.RecordBatch], end_token_id: int
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield the ``doc_id`` and token IDs of each row."""
        for chunk in split_batches(batches):
            yield from zip(
                chunk["doc_id"].to_pylist(), self.encode(chunk["text"], end_token_id)
            )

    def _is_safe(self, find_split_points: Callable[[np.ndarray], np.ndarray]) -> bool:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def pre_tokenize(text: bytes) -> list[str]:
            normalized = (
                normalizer.normalize_str(text.decode())
                if normalizer is not None
                else text.decode()
            )
            return [part for part, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        probe = _PROBE_TEXT.encode()
        spans = pairwise(
            [0, *find_split_points(np.frombuffer(probe, np.uint8)), len(probe)]
        )
        return pre_tokenizer is not None and [
            part for start, end in spans for part in pre_tokenize(probe[start:end])
        ] == pre_tokenize(probe)

    def _encode_each(self, words: pa.Array) -> Iterator[RaggedArray]:
        # Set here because this flag is lost when the tokenizer is pickled.
        self._tokenizer.encode_special_tokens = True
        for chunk in iter_chunk_slices(words, _TOKENIZER_BATCH_BYTES):
            strings = words[chunk].to_numpy(zero_copy_only=False).tolist()
            encoded = self._tokenizer.encode(
                strings, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoded.word_ids, np.int64), minlength=len(strings)
            )
            yield RaggedArray.from_lengths(
                np.array(encoded.ids, TOKEN_ID_DTYPE), lengths
            )


def _find_spaces_before_words(text: np.ndarray) -> np.ndarray:
    space_offsets = np.flatnonzero(text[:-1] == 0x20)
    return space_offsets[~_IS_WHITESPACE_LEAD_BYTE[text[space_offsets + 1]]]


def _find_punctuation_after_letters(text: np.ndarray) -> np.ndarray:
    preceding_offsets = np.flatnonzero(_IS_PUNCTUATION_OR_NEWLINE.take(text[1:]))
    return preceding_offsets[_IS_ASCII_LETTER[text[preceding_offsets]]] + 1
