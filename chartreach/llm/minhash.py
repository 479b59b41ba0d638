"""Word shingles and their sketches: one-permutation MinHash, LSH band buckets and parity bitmaps."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartreach.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
    splitmix64,
)
from chartreach.llm.texts import split_words, string_hashes

_EMPTY_BIN = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches two texts as near-duplicates if their shingle sets have a Jaccard similarity of at least ``percent``.

    A shingle is ``shingle_words`` consecutive words, with ASCII letters lowercased. A shorter text is one shingle,
    and a text without words has none. The LSH band length is the largest for which a pair exactly at the threshold
    has a false negative probability (no shared bucket) of at most ``miss_chance``.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    miss_chance: float = 1e-4

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be 1 to 100 percent"
            )
        if not self.band_length:
            raise ValueError(
                f"{self.bands} bands are too few for a similarity of {self.percent} percent"
            )

    @property
    def band_length(self) -> int:
        threshold = self.percent / 100
        return sum(
            (1 - threshold**length) ** self.bands <= self.miss_chance
            for length in range(1, 17)
        )

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = split_words(pc.ascii_lower(texts))
        word_counts = words.ids.lengths
        # Zero-pad each text so that shingles never cross into the next text and a short text still fills one shingle.
        starts = words.ids.offsets[:-1] + self.shingle_words * np.arange(len(texts))
        padded = np.zeros(
            len(words.ids.values) + self.shingle_words * len(texts), np.uint64
        )
        padded[concat_ranges(starts, word_counts)] = string_hashes(words.vocabulary)[
            words.ids.values
        ]
        hashes = padded
        for shift in range(1, self.shingle_words):
            hashes = splitmix64(hashes[:-1]) + padded[shift:]

        shingle_counts = np.maximum(
            word_counts - self.shingle_words + 1, word_counts > 0
        )
        shingles = RaggedArray.from_lengths(
            splitmix64(hashes[concat_ranges(starts, shingle_counts)]), shingle_counts
        )
        for text_shingles in shingles:
            text_shingles.sort()
        is_first_occurrence = mark_run_starts(shingles.values)
        is_first_occurrence[shingles.offsets[:-1][shingle_counts > 0]] = True
        return shingles.where(is_first_occurrence)

    def buckets(self, sets: RaggedArray) -> RaggedArray:
        """Return one LSH bucket key per band for each set. Empty sets have no buckets."""
        signatures = compute_one_permutation_signatures(
            sets, self.bands * self.band_length
        )[sets.lengths > 0]
        keys = np.arange(self.bands, dtype=np.uint64)
        for values in np.split(signatures, self.band_length, axis=1):
            keys = splitmix64(keys) + values
        return RaggedArray.from_lengths(
            keys.view(np.int64).ravel(), self.bands * (sets.lengths > 0)
        )

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether two complete, non-empty shingle sets meet the Jaccard threshold."""
        intersection_size = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )

    def tolerates(
        self, symmetric_diff_size: np.ndarray, total_size: np.ndarray
    ) -> np.ndarray:
        """Check whether two sets meet the threshold, given their symmetric difference size and summed sizes."""
        return (100 + self.percent) * symmetric_diff_size <= (
            100 - self.percent
        ) * total_size


def compute_one_permutation_signatures(sets: RaggedArray, num_bins: int) -> np.ndarray:
    """Return each set's minimum hash in each of ``num_bins`` equal-width bins (Li, Owen and Zhang, NIPS 2012).

    Each empty bin probes the others in its own random order, shared by all sets, and copies the first
    non-empty one (optimal densification: Shrivastava, ICML 2017).
    """
    bin_indices = (
        (sets.values >> np.uint64(32)) * np.uint64(num_bins) >> np.uint64(32)
    ).astype(np.int64)
    min_hashes = np.full(len(sets) * num_bins, _EMPTY_BIN)
    np.minimum.at(min_hashes, sets.owners() * num_bins + bin_indices, sets.values)
    min_hashes = min_hashes.reshape(-1, num_bins)

    signatures = min_hashes.copy()
    rows, empty_bins = np.nonzero(
        (min_hashes == _EMPTY_BIN) & (sets.lengths > 0)[:, None]
    )
    for probe_bins in np.argsort(
        splitmix64(np.arange(num_bins * num_bins)).reshape(num_bins, num_bins), axis=0
    ):
        signatures[rows, empty_bins] = probed_hashes = min_hashes[
            rows, probe_bins[empty_bins]
        ]
        rows = rows[probed_hashes == _EMPTY_BIN]
        empty_bins = empty_bins[probed_hashes == _EMPTY_BIN]
    return signatures


def compute_parity_bitmaps(sets: RaggedArray) -> RaggedArray:
    """Build a bitmap of 64-bit words per set, toggling one bit per shingle (Sandes, Teodoro and Melo, 2020).

    Shared shingles cancel out, so the Hamming distance between two bitmaps is a lower bound on the size of their
    sets' symmetric difference. A bitmap has two to four bits per shingle, and its word count is a power of two so
    that it can be folded to a smaller size.
    """
    num_words = 1 << np.frexp(sets.lengths // 32)[1].astype(np.int64)
    offsets = lengths_to_offsets(num_words)
    set_indices = sets.owners()
    bits = sets.values.view(np.int64) & (64 * num_words[set_indices] - 1)
    bitmaps = np.zeros(offsets[-1], np.uint64)
    np.bitwise_xor.at(
        bitmaps,
        offsets[set_indices] + (bits >> 6),
        np.uint64(1) << (bits & 63).astype(np.uint64),
    )
    return RaggedArray(bitmaps, offsets)


def fold_bitmap(bitmap: np.ndarray, num_words: int) -> np.ndarray:
    return (
        bitmap
        if len(bitmap) == num_words
        else np.bitwise_xor.reduce(bitmap.reshape(-1, num_words))
    )
