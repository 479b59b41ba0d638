"""Per-document text statistics used by the quality rules. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartreach.llm.arrays import RaggedArray, mark_run_starts, splitmix64
from chartreach.llm.texts import to_code_points, is_letter, split_words

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": f"characters of {SYMBOLS}",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": f"words in windows of {REPEAT_WINDOW} words that occur twice or more, the first time included",
    "n_lines": "lines with a word",
    "n_letters": "letters",
    "n_upper_words": "words in capitals",
    "n_letterless_words": "words without a letter",
    "n_echo_words": "words that equal the word before",
    "n_repeat_pairs": "pairs of neighbouring words that equal an earlier pair",
    "top_word_count": "occurrences of the most frequent word",
}


def compute_rule_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for each text, in the same key order. All counts are zero for an empty text."""
    words = split_words(texts)
    vocab_code_points = to_code_points(words.vocabulary)
    letter_counts = vocab_code_points.sums(is_letter(vocab_code_points.values))
    line_counts, distinct_line_counts = _count_lines(texts)
    bigrams = _encode_bigrams(words.ids)

    def sum_per_text(vocab_values: np.ndarray) -> np.ndarray:
        return words.ids.sums(vocab_values[words.ids.values])

    return {
        "n_words": words.ids.lengths,
        "word_chars": sum_per_text(vocab_code_points.lengths),
        "n_symbols": sum_per_text(
            vocab_code_points.sums(
                np.isin(vocab_code_points.values, list(map(ord, SYMBOLS)))
            )
        ),
        "n_dup_lines": line_counts - distinct_line_counts,
        "n_repeat_words": words.ids.sums(_in_repeated_window(words.ids)),
        "n_lines": line_counts,
        "n_letters": sum_per_text(letter_counts),
        "n_upper_words": sum_per_text(
            pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False)
        ),
        "n_letterless_words": sum_per_text(letter_counts == 0),
        "n_echo_words": bigrams.sums(
            bigrams.values >> 32 == bigrams.values & 0xFFFFFFFF
        ),
        "n_repeat_pairs": np.array(
            [np.count_nonzero(~mark_run_starts(np.sort(row))) for row in bigrams],
            np.int64,
        ),
        "top_word_count": _count_top_words(words.ids),
    }


def _count_lines(texts: pa.Array) -> np.ndarray:
    nonblank_lines = (
        list(filter(bytes.strip, text.split(b"\n")))
        for text in texts.cast(pa.binary()).to_pylist()
    )
    return (
        np.array([(len(lines), len(set(lines))) for lines in nonblank_lines], np.int64)
        .reshape(-1, 2)
        .T.copy()
    )


def _encode_bigrams(word_ids: RaggedArray) -> RaggedArray:
    """Pack each bigram within a text into an int64, with the first word's id in the upper 32 bits."""
    bigrams = np.roll(word_ids.values, 1).astype(np.int64) << 32 | word_ids.values
    return RaggedArray(bigrams, word_ids.offsets).where(
        ~mark_run_starts(word_ids.owners())
    )


def _count_top_words(word_ids: RaggedArray) -> np.ndarray:
    text_word_keys = np.sort(word_ids.owners() << 32 | word_ids.values)
    run_starts = np.flatnonzero(mark_run_starts(text_word_keys))
    max_counts = np.zeros(len(word_ids), np.int64)
    np.maximum.at(
        max_counts,
        text_word_keys[run_starts] >> 32,
        np.diff(run_starts, append=len(text_word_keys)),
    )
    return max_counts


def _in_repeated_window(word_ids: RaggedArray) -> np.ndarray:
    """Mark words in windows that repeat within a text. Candidates are found by hash, then compared exactly."""
    text_indices = word_ids.owners()
    num_windows = max(0, len(text_indices) - REPEAT_WINDOW + 1)
    text_word_keys = text_indices << 32 | word_ids.values
    word_hashes = splitmix64(text_word_keys)
    window_hashes = np.zeros(num_windows, np.uint64)
    for shift in range(REPEAT_WINDOW):
        window_hashes = (
            window_hashes * np.uint64(1_000_003)
            + word_hashes[shift : shift + num_windows]
        )
    starts = np.flatnonzero(
        text_indices[:num_windows] == text_indices[REPEAT_WINDOW - 1 :]
    )
    starts = starts[np.argsort(window_hashes[starts])]
    same_as_previous = ~mark_run_starts(window_hashes[starts])
    candidates = starts[
        same_as_previous | np.roll(same_as_previous, -1), None
    ] + np.arange(REPEAT_WINDOW)

    window_keys = (
        text_word_keys[candidates]
        .view(f"V{text_word_keys.itemsize * REPEAT_WINDOW}")
        .ravel()
    )
    _, inverse, counts = np.unique(window_keys, return_inverse=True, return_counts=True)
    is_repeated = np.zeros(len(text_indices), bool)
    is_repeated[candidates[counts[inverse] > 1]] = True
    return is_repeated
