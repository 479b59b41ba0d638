"""SentencePiece encoding and decoding, using a suffix array to match pieces.

For each batch, the words missing from the worker's cache are concatenated and indexed. Every vocabulary piece is
looked up in that index, and its occurrences become the edges of a lattice. The edges are sorted by position
and relaxed in that order, vectorized across words: a unigram model selects the edge with the best total score
(Viterbi), and a BPE model selects the only edge that can validly extend the current path. Token ids match those
of the ``sentencepiece`` library, which is used only to load the model file and normalize the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from chartreach.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    mark_run_starts,
    slice_by_size,
)
from chartreach.llm.merge_rules import MergeRules
from chartreach.llm.suffix_array import Patterns
from chartreach.llm.texts import (
    iter_chunk_slices,
    to_code_points,
    select_id_and_text,
    split_batches,
)
from chartreach.llm.tokens import TOKEN_ID_DTYPE, CachedWordEncoder
from chartreach.llm.workers import WorkerCachedObject

SPACE_MARK = "▁"

_INDEX_BYTES = 256 * 1024
_DECODE_BATCH_SIZE = 512 * 1024
# A unigram model scores an out-of-vocabulary character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10


def encode_pieces(
    documents_df: DataFrame, model_path: str, verify: bool = False
) -> DataFrame:
    """Tokenize each row's full text, returning ``doc_id`` and ``ids``. Null or empty text yields an empty array.

    With ``verify``, add a ``restored`` column indicating whether the text round-trips through decoding. Null or
    duplicate document ids are allowed and other columns are ignored. No shuffle is required, and executors do
    not need access to the model file.
    """
    codec = WorkerCachedObject(documents_df.sparkSession, PieceCodec(model_path))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            columns = {
                "doc_id": chunk["doc_id"],
                "ids": codec.get().encode(chunk["text"]),
            }
            if verify:
                columns["restored"] = pc.equal(
                    codec.get().decode(columns["ids"]), chunk["text"]
                )
            yield pa.record_batch(columns)

    return select_id_and_text(documents_df).mapInArrow(
        encode_batches, "doc_id long, ids array<int>" + ", restored boolean" * verify
    )


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids``, returning ``doc_id`` and ``text``. A null array yields null text. See ``PieceCodec.decode``."""
    codec = WorkerCachedObject(encoded_df.sparkSession, PieceCodec(model_path))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": codec.get().decode(batch["ids"])}
            )

    typed_df = encoded_df.select(
        col("doc_id").cast("long"), col("ids").try_cast("array<int>")
    )
    return typed_df.mapInArrow(decode_batches, "doc_id long, text string")


class PieceCodec:
    """Encoder and decoder for a BPE or unigram model, with or without byte fallback."""

    def __init__(self, model_path: str):
        self._model = model = SentencePieceProcessor(model_file=model_path)
        vocabulary = model.id_to_piece(list(range(len(model))))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_to_id = {
            piece: piece_id
            for piece_id, piece in enumerate(vocabulary)
            if not any(check(piece_id) for check in special_checks)
        }
        self._unknown = model.unk_id()
        self._scores = np.array(model.get_score(list(range(len(model)))))
        self._scores[self._unknown] = (
            self._scores[list(piece_to_id.values())].min() - _UNKNOWN_PENALTY
        )
        self._merges = (
            None if _is_unigram(model) else MergeRules(piece_to_id, self._scores)
        )

        usable_pieces = {
            piece: piece_id
            for piece, piece_id in piece_to_id.items()
            if self._merges is None or self._merges.can_form[piece_id]
        }
        self._patterns = Patterns(to_code_points(pa.array(usable_pieces)))
        self._pattern_ids = np.int32([*usable_pieces.values()])
        self._lengths = np.array(
            [len(piece) if piece in piece_to_id else 1 for piece in vocabulary],
            np.int32,
        )
        self._cuts_at_words = not any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in usable_pieces
        )
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)],
            TOKEN_ID_DTYPE,
        )
        self._has_byte_fallback = bool((self._byte_ids != self._unknown).all())
        self._memo = CachedWordEncoder()

        self._surfaces = RaggedArray.from_strings(
            pa.array(
                [_piece_to_bytes(model, piece_id) for piece_id in range(len(model))]
            )
        )
        adds_dummy_prefix = model.normalize("a").startswith(SPACE_MARK)
        self._begins_with_added_space = np.array(
            [adds_dummy_prefix and piece.startswith(SPACE_MARK) for piece in vocabulary]
        )
        if any(
            piece_id in model.encode(piece)
            for piece, piece_id in piece_to_id.items()
            if piece not in usable_pieces
        ):
            raise ValueError("BPE models with user-defined symbols are not supported")

    def encode(self, texts: pa.Array) -> pa.Array:
        normalized = [self._model.normalize(text) for text in texts.to_pylist()]
        text_bytes = RaggedArray.from_strings(pa.array(normalized, pa.string()))
        ids = self._memo.encode(
            text_bytes,
            (
                _find_word_starts(text_bytes)
                if self._cuts_at_words
                else text_bytes.offsets
            ),
            self._encode_words,
        )
        return RaggedArray(ids.values.view(np.int32), ids.offsets).to_lists()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode lists of token ids to text, skipping control ids.

        Null or out-of-range ids decode as the unknown piece, and invalid UTF-8 is replaced with U+FFFD.
        """
        chunks = slice_by_size(
            pc.list_value_length(id_lists).fill_null(0).to_numpy(), _DECODE_BATCH_SIZE
        )
        return pa.concat_arrays([self._spell(id_lists[chunk]) for chunk in chunks])

    def _spell(self, id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)), flat_ids, self._unknown
        )
        ids = RaggedArray.from_lengths(
            valid_ids, pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        if not (has_text := (self._surfaces.lengths > 0)[ids.values]).all():
            ids = ids.where(has_text)
        prefix_lengths = np.zeros(len(ids), int)
        prefix_lengths[ids.lengths > 0] = self._begins_with_added_space[
            ids.values[ids.offsets[:-1][ids.lengths > 0]]
        ]
        prefixed_texts = zip(ids.spelled_with(self._surfaces), prefix_lengths)
        texts = [
            text[prefix_length:].tobytes().decode(errors="replace")
            for text, prefix_length in prefixed_texts
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    def _encode_words(self, words: pa.Array) -> Iterator[RaggedArray]:
        for chunk in iter_chunk_slices(words, _INDEX_BYTES):
            code_points = to_code_points(words[chunk])
            starts, piece_ids = (
                values.astype(np.int32) for values in self._edges(code_points)
            )
            bounds = _find_safe_split_positions(
                starts, starts + self._lengths[piece_ids], len(code_points.values)
            )
            yield self._read_paths(
                code_points, bounds, self._relax(starts, piece_ids, bounds)
            )

    def _edges(self, words: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each lattice edge's start and piece id. Out-of-vocabulary characters get an unknown-piece edge."""
        starts, pattern_indices = self._patterns.occurrences(words.values)
        piece_ids = self._pattern_ids[pattern_indices]
        lengths = self._lengths[piece_ids]
        within_word = (
            starts + lengths <= words.offsets[1:].repeat(words.lengths)[starts]
        )
        unknown_starts = np.flatnonzero(
            np.bincount(starts[lengths == 1], minlength=len(words.values)) == 0
        )
        return np.append(starts[within_word], unknown_starts), np.append(
            piece_ids[within_word], np.full(len(unknown_starts), self._unknown)
        )

    def _relax(
        self, starts: np.ndarray, piece_ids: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return backpointers: the last piece of the path ending at each position. The lattices between ``bounds``
        are independent, so each step relaxes all edges that end at the same offset within their lattice.
        """
        ends = starts + self._lengths[piece_ids]
        lattice_starts = bounds[:-1].repeat(np.diff(bounds))[starts]
        depths = ends - lattice_starts
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        starts, ends, piece_ids, is_first = (
            starts[order],
            ends[order],
            piece_ids[order],
            (starts == lattice_starts)[order],
        )
        backpointers = np.zeros(bounds[-1] + 1, np.int64)
        best_scores = np.full(bounds[-1] + 1, -np.inf)
        for step in starmap(slice, pairwise(lengths_to_offsets(np.bincount(depths)))):
            step_starts = starts[step]
            step_ends = ends[step]
            step_ids = piece_ids[step]
            step_is_first = is_first[step]
            if self._merges is None:
                path_scores = (
                    np.where(step_is_first, 0, best_scores[step_starts])
                    + self._scores[step_ids]
                )
                np.maximum.at(best_scores, step_ends, path_scores)
                selected = np.flatnonzero(path_scores == best_scores[step_ends])
                # Break score ties in favor of the longest final piece.
                selected = selected[
                    np.lexsort((step_starts[selected], step_ends[selected]))
                ]
                selected = selected[mark_run_starts(step_ends[selected])]
            else:
                selected = step_is_first.copy()
                selected[~step_is_first] = self._merges.may_follow(
                    backpointers[step_starts[~step_is_first]], step_ids[~step_is_first]
                )
            backpointers[step_ends[selected]] = step_ids[selected]
        return backpointers

    def _read_paths(
        self, words: RaggedArray, bounds: np.ndarray, backpointers: np.ndarray
    ) -> RaggedArray:
        id_by_position = np.full(len(words.values), -1)
        lattice_starts = bounds[:-1]
        positions = bounds[1:]
        while len(positions):
            piece_ids = backpointers[positions]
            positions = positions - self._lengths[piece_ids]
            id_by_position[positions] = piece_ids
            lattice_starts, positions = (
                lattice_starts[positions > lattice_starts],
                positions[positions > lattice_starts],
            )

        is_unknown = id_by_position == self._unknown
        if not self._has_byte_fallback:
            id_by_position[
                is_unknown
                & ~mark_run_starts(is_unknown)
                & ~mark_run_starts(words.owners())
            ] = -1
            return RaggedArray(
                id_by_position.astype(TOKEN_ID_DTYPE), words.offsets
            ).where(id_by_position >= 0)
        # The lookup table maps each piece to itself, with an extra row of byte ids for each unknown character.
        vocab_size = len(self._lengths)
        unknown_bytes = RaggedArray.from_strings(
            pa.array(map(chr, words.values[is_unknown].tolist()), pa.string())
        )
        identity_table = RaggedArray(
            np.arange(vocab_size, dtype=TOKEN_ID_DTYPE), np.arange(vocab_size + 1)
        )
        id_by_position[is_unknown] = vocab_size + np.arange(len(unknown_bytes))
        path = RaggedArray(id_by_position, words.offsets).where(id_by_position >= 0)
        return path.spelled_with(
            RaggedArray.stacked(
                [
                    identity_table,
                    RaggedArray(
                        self._byte_ids[unknown_bytes.values], unknown_bytes.offsets
                    ),
                ]
            )
        )


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its n-best encoding support, since the library doesn't expose the model type."""
    try:
        return bool(model.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False


def _piece_to_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    if model.is_byte(piece_id):
        return bytes.fromhex(model.id_to_piece(piece_id)[3:5])
    if model.is_control(piece_id) or model.is_unknown(piece_id):
        return model.decode([piece_id]).encode()
    return model.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode()


def _find_word_starts(text_bytes: RaggedArray) -> np.ndarray:
    """Return the byte offset of each ``SPACE_MARK`` that doesn't immediately follow another."""
    first, second, third = SPACE_MARK.encode()
    offsets = np.flatnonzero(text_bytes.values == first)
    offsets = offsets[
        (text_bytes.values[offsets + 1] == second)
        & (text_bytes.values[offsets + 2] == third)
    ]
    return offsets[np.diff(offsets, prepend=-4) > 3]


def _find_safe_split_positions(
    starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    crossing_counts = np.cumsum(
        np.bincount(starts + 1, minlength=length + 1)
        - np.bincount(ends, minlength=length + 1)
    )
    return np.flatnonzero(crossing_counts == 0).astype(np.int32)
