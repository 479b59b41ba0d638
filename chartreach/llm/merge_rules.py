"""Compatibility checks for adjacent pieces in byte-pair encoding (BPE).

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair re-encodes to the same two
pieces (Berglund and van der Merwe, 2023). This reduces merging to a search for the unique path of compatible pairs.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain, pairwise

import numpy as np

from chartreach.llm.arrays import lengths_to_offsets

_CACHE_BITS = 20


class MergeRules:
    """BPE merge rules. ``pieces`` maps each piece to its id. Merges apply by highest score, then leftmost position."""

    def __init__(self, pieces: Mapping[str, int], scores: np.ndarray):
        self._size = len(scores)
        piece_scores = {
            piece: float(scores[piece_id]) for piece, piece_id in pieces.items()
        }
        merges = sorted(
            (pieces[piece[:split]] * self._size + pieces[piece[split:]], score)
            for piece, score in piece_scores.items()
            for split in range(1, len(piece))
            if piece[:split] in pieces and piece[split:] in pieces
        )
        self._pairs, self._pair_scores = map(
            np.array, zip(*merges, (self._size**2, -np.inf))
        )

        traces: list[list[tuple[int, int, float]]] = [[] for _ in scores]
        for piece, piece_id in pieces.items():
            states = _trace_merges(piece, piece_scores)
            if states[-1][0] == piece and all(
                character in pieces for character in piece
            ):
                traces[piece_id] = [
                    (pieces[first], pieces[last], score)
                    for first, last, score in states
                ]
        lengths = np.array([len(states) for states in traces])
        self.can_form = lengths > 0
        self._first_state = lengths_to_offsets(lengths)
        self._leftmost, self._rightmost, self._next_score = map(
            np.array, zip(*chain.from_iterable(traces))
        )
        self._memo = np.empty(0, np.int64)

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each pair re-encodes to the same two pieces. Both pieces must satisfy ``can_form``."""
        if not len(self._memo):
            self._memo = np.full(2**_CACHE_BITS, -1, np.int64)
        pair_keys = left.astype(np.int64) * self._size + right
        slots = (pair_keys * 0x9E3779B1 >> 12) & (2**_CACHE_BITS - 1)
        # Direct-mapped cache: each slot stores the latest pair hashed to it, with the result in the lowest bit.
        entries = self._memo[slots]
        if len(cache_misses := np.flatnonzero(entries >> 1 != pair_keys)):
            unique_keys, inverse = np.unique(
                pair_keys[cache_misses], return_inverse=True
            )
            new_entries = 2 * unique_keys + self._replay(
                *np.divmod(unique_keys, self._size)
            )
            entries[cache_misses] = self._memo[slots[cache_misses]] = new_entries[
                inverse
            ]
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in priority order and check that no cross-boundary merge takes precedence."""
        is_compatible = np.ones(len(left), bool)
        active_pairs = np.arange(len(left))
        left_state = self._first_state[left]
        right_state = self._first_state[right]
        while len(active_pairs):
            boundary_key = (
                self._rightmost[left_state] * self._size + self._leftmost[right_state]
            )
            merge_idx = self._pairs.searchsorted(boundary_key)
            boundary_score = np.where(
                self._pairs[merge_idx] == boundary_key,
                self._pair_scores[merge_idx],
                -np.inf,
            )
            left_score = self._next_score[left_state]
            right_score = self._next_score[right_state]
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_compatible[active_pairs[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_score, right_score) > -np.inf
            )
            advance_left = left_score >= right_score
            left_state = (left_state + advance_left)[is_active]
            right_state = (right_state + ~advance_left)[is_active]
            active_pairs = active_pairs[is_active]
        return is_compatible


def _trace_merges(
    piece: str, piece_scores: Mapping[str, float]
) -> list[tuple[str, str, float]]:
    """Encode a piece's text and return the first symbol, last symbol and next merge score at each step."""
    symbols, states = list(piece), []
    while True:
        scores = [
            piece_scores.get(left + right, -np.inf) for left, right in pairwise(symbols)
        ]
        best_score = max(scores, default=-np.inf)
        states.append((symbols[0], symbols[-1], best_score))
        if best_score == -np.inf:
            return states
        merge_idx = scores.index(best_score)
        symbols[merge_idx : merge_idx + 2] = [
            symbols[merge_idx] + symbols[merge_idx + 1]
        ]
