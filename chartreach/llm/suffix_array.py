"""Multi-pattern string matching using a suffix array (Manber and Myers, 1993)."""

from __future__ import annotations

import numpy as np

from chartreach.llm.arrays import RaggedArray, concat_ranges, mark_run_starts

_LAST_CODE_POINT = 0x10FFFF


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of a non-empty code point array, sorting suffixes by their first ``depth`` code points.

    Uses prefix doubling. Keys are only sorted and re-ranked when the next doubling would overflow them.
    """
    keys = np.cumsum(np.bincount(text) > 0)[text]
    prefix_length = 1
    while prefix_length < depth:
        if keys.max() >= 2**31:
            order = keys.argsort()
            keys[order] = np.cumsum(mark_run_starts(keys[order]))
        next_keys = keys * (keys.max() + 1)
        next_keys[: max(len(keys) - prefix_length, 0)] += keys[prefix_length:]
        keys, prefix_length = next_keys, 2 * prefix_length
    return keys.argsort()


class Patterns:
    """Non-empty code point patterns, each stored as the lexicographic bounds of the strings with that prefix."""

    def __init__(self, patterns: RaggedArray):
        self._depth = int(patterns.lengths.max())
        bounds = np.zeros((2, len(patterns), self._depth), "<u4")
        bounds[1] = _LAST_CODE_POINT
        bounds[:, np.arange(self._depth) < patterns.lengths[:, None]] = patterns.values
        lower_bounds, upper_bounds = bounds.view(f"<U{self._depth}")[..., 0]
        # Sort patterns for CPU cache locality: consecutive binary searches then follow similar paths.
        self._numbers = lower_bounds.argsort()
        self._least, self._greatest = (
            lower_bounds[self._numbers],
            upper_bounds[self._numbers],
        )

    def occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, using two binary searches per pattern."""
        suffix_array = build_suffix_array(text, self._depth)
        padded = np.concatenate([text, np.zeros(self._depth, "<u4")])
        suffixes = np.ndarray(
            len(text), f"<U{self._depth}", padded, strides=padded.strides
        )
        range_starts = suffixes.searchsorted(self._least, "left", suffix_array)
        counts = (
            suffixes.searchsorted(self._greatest, "right", suffix_array) - range_starts
        )
        return suffix_array[concat_ranges(range_starts, counts)], self._numbers.repeat(
            counts
        )
