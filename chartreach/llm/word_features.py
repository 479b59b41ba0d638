"""Word-level features for language identification: affixes, character n-grams and lexicon membership."""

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
from chartreach.llm.texts import TokenizedTexts, to_code_points, is_letter, split_words

# Features are hashed into 2**FEATURE_BITS weights per language.
FEATURE_BITS = 18
MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4
# A word must occur in at least this many of a language's passages to be included in its lexicon.
LEXICON_MIN_PASSAGES = 3

_NGRAM, _PREFIX, _SUFFIX, _ENTRY, _LEXICONS = splitmix64(np.arange(5))
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class NormalizedWords:
    """Words from a batch of texts, lowercased and stripped of non-letters. Words with no letters are dropped.

    ``ids`` has one row of indices into ``spellings`` per text. ``chosen`` is a mask of the words retained from
    ``all_words``.
    """

    all_words: TokenizedTexts
    chosen: np.ndarray
    ids: RaggedArray
    spellings: RaggedArray

    @classmethod
    def of(cls, texts: pa.Array) -> NormalizedWords:
        words = split_words(texts)
        code_points = to_code_points(pc.utf8_lower(words.vocabulary))
        normalized = (
            code_points.where(is_letter(code_points.values))
            .to_binary()
            .dictionary_encode()
        )
        distinct_words = RaggedArray.from_strings(normalized.dictionary)
        spellings = RaggedArray(
            distinct_words.values.view("<u4").astype(np.uint64),
            distinct_words.offsets // 4,
        )
        word_ids = normalized.indices.to_numpy()[words.ids.values]
        has_letters = spellings.lengths[word_ids] > 0
        return cls(
            words,
            has_letters,
            RaggedArray(word_ids, words.ids.offsets).where(has_letters),
            spellings,
        )

    def hashes(self) -> np.ndarray:
        """Return one hash per distinct normalized word."""
        spellings = self.spellings
        positions = concat_ranges(
            np.zeros(len(spellings), np.int64), spellings.lengths
        ).view(np.uint64)
        return spellings.sums(
            splitmix64(positions << np.uint64(32) | spellings.values), np.uint64
        )


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of known words, each paired with a hash of the set of languages that use the word."""

    words: np.ndarray
    languages: np.ndarray

    @classmethod
    def of_passages(cls, passages: pa.Array, labels: np.ndarray) -> Lexicon:
        entries_per_language = []
        for label in np.unique(labels):
            words = NormalizedWords.of(passages.filter(labels == label))
            passage_word_ids = (
                np.unique(words.ids.owners() << 32 | words.ids.values) & 0xFFFFFFFF
            )
            frequent_hashes = words.hashes()[
                np.bincount(passage_word_ids, minlength=len(words.spellings))
                >= LEXICON_MIN_PASSAGES
            ]
            entries_per_language.append(
                np.column_stack(
                    [frequent_hashes, splitmix64(np.full(len(frequent_hashes), label))]
                )
            )
        # Append a sentinel with the maximum hash, so binary search always returns a valid index.
        entries = np.concatenate(
            [*entries_per_language, np.array([[2**64 - 1, 0]], np.uint64)]
        )
        entries = entries[entries[:, 0].argsort()]
        run_starts = np.flatnonzero(mark_run_starts(entries[:, 0]))
        return cls(
            entries[run_starts, 0], np.bitwise_xor.reduceat(entries[:, 1], run_starts)
        )

    def features(self, word_hashes: np.ndarray) -> list[np.ndarray]:
        """Return word identity and lexicon membership features. Out-of-vocabulary words all share the same two."""
        positions = self.words.searchsorted(word_hashes)
        is_known = self.words[positions] == word_hashes
        return [
            splitmix64(_ENTRY + word_hashes * is_known),
            splitmix64(_LEXICONS + self.languages[positions] * is_known),
        ]


def extract_word_features(words: NormalizedWords, lexicon: Lexicon) -> RaggedArray:
    """Return one row of hashed feature indices per distinct normalized word."""
    letters = words.spellings.values
    starts = words.spellings.offsets[:-1]
    lengths = words.spellings.lengths
    # One (feature count per word, feature hashes) pair for each feature type.
    feature_groups = [
        (np.ones(len(lengths), np.int64), hashes)
        for hashes in lexicon.features(words.hashes())
    ]

    ngrams = np.full(len(letters) + 1, _NGRAM)
    for size in range(1, MAX_NGRAM_LENGTH + 1):
        ngrams = (ngrams[:-1] + letters[size - 1 :]) * _HASH_BASE
        counts = np.maximum(lengths - size + 1, 0)
        feature_groups.append((counts, ngrams[concat_ranges(starts, counts)]))

    prefixes = np.full(len(lengths), _PREFIX)
    suffixes = np.full(len(lengths), _SUFFIX)
    for size in range(1, MAX_AFFIX_LENGTH + 1):
        has_affix = lengths >= size
        for affixes, positions in (
            (prefixes, starts + size - 1),
            (suffixes, starts + lengths - size),
        ):
            affixes[has_affix] = affix_hashes = (
                affixes[has_affix] + letters[positions[has_affix]]
            ) * _HASH_BASE
            feature_groups.append((has_affix.astype(np.int64), affix_hashes))

    offsets = lengths_to_offsets(sum(counts for counts, _ in feature_groups))
    features = np.empty(offsets[-1], np.int32)
    write_offsets = offsets[:-1].copy()
    for counts, hashes in feature_groups:
        features[concat_ranges(write_offsets, counts)] = hashes >> np.uint64(
            64 - FEATURE_BITS
        )
        write_offsets += counts
    return RaggedArray(features, offsets)
