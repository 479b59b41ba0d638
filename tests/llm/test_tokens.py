"""Test per-word encoding, token counts, sequence packing and token files against the tokenizers library."""

import math
import random
from bisect import bisect
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from chartreach.llm.packing import PackingConfig, best_fit_decreasing, pack_sequences
from chartreach.llm.patched_blocks import BLOCK_SIZE, PatchedBlocks
from chartreach.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from chartreach.llm.token_counts import LengthHistogram, compute_length_histogram
from chartreach.llm.token_files import (
    TokenFile,
    read_token_files,
    read_token_manifest,
    write_token_files,
)
from chartreach.llm.tokens import TextEncoder, resolve_vocabulary_path
from chartreach.sources.filesystem import InputError
from chartreach.sources.scratch import materialize
from tests.helpers import assert_same_rows, records, tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_reference_token_ids,
    generate_edge_case_documents,
)


@pytest.mark.parametrize("memo_bytes", [300, 40_000, 10**6])
@pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY])
def test_per_word_encoding_matches_full_text_encoding(name, memo_bytes):
    rng = random.Random(3)
    encoder = TextEncoder(resolve_vocabulary_path(name), memo_bytes)
    fragments = [
        *"aAs  \n\t.,'_<1é🌙Σ中\u0301\u0338\xa0\x85\u2028\u3000\x1c\0",
        "ll",
        "\r\n",
    ]
    for _ in range(5):
        texts = [
            *EDGE_CASE_TEXTS[1:],
            *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(600)),
        ]
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == [
            get_reference_token_ids(name, text) for text in texts
        ]


def test_word_hash_collisions_do_not_affect_token_ids(monkeypatch):
    monkeypatch.setattr(
        "chartreach.llm.tokens.string_hashes",
        lambda words: np.ones(len(words), np.uint64),
    )
    encoder = TextEncoder(resolve_vocabulary_path(BYTE_VOCABULARY))
    for text in ("one two three", "three two one two"):
        assert encoder.encode(
            pa.array([text])
        ).values.tolist() == get_reference_token_ids(BYTE_VOCABULARY, text)


def test_falls_back_to_full_text_when_tokenizer_merges_across_spaces(tmp_path):
    vocabulary = {"q": 0, "z": 1, " ": 2, "q ": 3, "q z": 4}
    Tokenizer(models.BPE(vocabulary, [("q", " "), ("q ", "z")])).save(
        str(tmp_path / "phrases.json")
    )
    assert TextEncoder(str(tmp_path / "phrases.json")).encode(
        pa.array(["q z q"])
    ).values.tolist() == [4, 2, 0]


def test_histogram_computes_totals_quantiles_and_truncation_stats(spark):
    rows = [*generate_edge_case_documents(), (None, "twice"), (None, "twice")]
    lengths = sorted(
        len(get_reference_token_ids(BYTE_VOCABULARY, text)) for _, text in rows
    )
    computed_histogram = compute_length_histogram(
        documents(spark, rows), resolve_vocabulary_path(BYTE_VOCABULARY)
    )
    histogram = LengthHistogram(materialize(computed_histogram.rows, "test"))

    def count_retained(limit):
        return sum(min(length, limit) for length in lengths)

    assert tuples(histogram.totals()) == [(len(rows), sum(lengths), max(lengths))]
    histogram_df = histogram.rows.select(
        "length", "documents", "truncated_tokens", "quantile"
    )
    expected = [
        (
            size,
            lengths.count(size),
            count_retained(size),
            bisect(lengths, size) / len(rows),
        )
        for size in set(lengths)
    ]
    assert_same_rows(tuples(histogram_df), expected)
    probabilities = [0.0, 0.125, 0.5, 0.75, 0.99, 1.0]
    expected_quantiles = [
        (p, lengths[max(math.ceil(p * len(lengths)), 1) - 1]) for p in probabilities
    ]
    assert_same_rows(tuples(histogram.quantiles(probabilities)), expected_quantiles)
    limits = [*range(700), max(lengths), 10**9]
    expected_truncation = [
        (
            limit,
            sum(size > limit for size in lengths),
            count_retained(limit),
            sum(lengths) - count_retained(limit),
        )
        for limit in limits
    ]
    assert_same_rows(tuples(histogram.truncation(limits)), expected_truncation)


def test_empty_corpus_has_no_tokens_or_quantiles(spark):
    histogram = compute_length_histogram(
        documents(spark, []), resolve_vocabulary_path(BYTE_VOCABULARY)
    )
    results = histogram.totals(), histogram.quantiles([0.5]), histogram.truncation([8])
    assert list(map(tuples, results)) == [[(0, 0, None)], [], [(8, 0, 0, 0)]]


@pytest.mark.parametrize("window", [1, 7, 64, 100])
def test_segment_tree_best_fit_matches_linear_search(window):
    lengths = random.Random(window).choices(range(1, window + 1), k=400)
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= window), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    windows = best_fit_decreasing(lengths, window)
    assert sorted(sum(lengths[item] for item in items) for items in windows) == sorted(
        loads
    )
    assert sorted(item for items in windows for item in items) == list(range(400))


def test_packing_includes_each_token_once_and_splits_only_oversized_documents(spark):
    rows = [
        *generate_edge_case_documents(long_words=3000),
        *[(7, "repeated row")] * 30,
        (None, "no id"),
        (8, " a" * 63),
        (9, " a" * 128),
    ]
    config = PackingConfig(window=64, pad_id=50_256, pool_size=16)
    path = resolve_vocabulary_path(BYTE_VOCABULARY)
    sequences = records(pack_sequences(documents(spark, rows), path, config))
    actual = []
    for sequence in sequences:
        ids, num_tokens = (
            np.frombuffer(sequence["token_ids"], "<u4").tolist(),
            sequence["n_tokens"],
        )
        assert ids[num_tokens:] == (
            [] if num_tokens.bit_count() == 1 else [50_256] * (64 - num_tokens)
        )
        offsets = [0, *accumulate(piece["length"] for piece in sequence["pieces"])]
        assert offsets == [
            *(piece["offset"] for piece in sequence["pieces"]),
            num_tokens,
        ]
        for piece, start, stop in zip(sequence["pieces"], offsets, offsets[1:]):
            actual.append(
                (piece["doc_id"], piece["start"], piece["doc_tokens"], ids[start:stop])
            )

    expected = []
    for doc_id, text in rows:
        ids = [*get_reference_token_ids(BYTE_VOCABULARY, text), 1]
        expected += [
            (doc_id, start, len(ids), ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]
    assert_same_rows(actual, expected)
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    assert (
        records(pack_sequences(documents(spark, rows[::-1]), path, config)) == sequences
    )


@pytest.mark.parametrize("percentile", [1, 50, 95, 100])
@pytest.mark.parametrize(
    "count", [0, 1, BLOCK_SIZE - 1, BLOCK_SIZE, 40 * BLOCK_SIZE + 1]
)
def test_blocks_round_trip_and_decode_ranges_at_every_bit_width(count, percentile):
    rng = np.random.default_rng(count)
    bit_widths = (np.arange(count) // BLOCK_SIZE + 30) % 33
    values = rng.integers(
        0, 2 ** np.where(rng.random(count) < 0.02, 32, bit_widths)
    ).astype("<u4")
    blocks = PatchedBlocks.encode(values, percentile)
    assert blocks.decode().tolist() == values.tolist()
    for start, stop in np.sort(rng.integers(0, count + 1, (20, 2))).tolist():
        assert blocks.decode(start, stop).tolist() == values[start:stop].tolist()


def test_outliers_do_not_increase_block_bit_width():
    values = 70_000 + np.arange(BLOCK_SIZE, dtype="<u4") % 8
    values[[5, 200]] = 70_000 + 800, 70_000 + 16
    blocks = PatchedBlocks.encode(values)
    assert blocks.index.tolist() == [(70_000, 0, 0), (0, 3, 2)]
    assert (
        blocks.exception_positions.tolist(),
        blocks.exception_high_bits.tolist(),
    ) == ([5, 200], [100, 2])


def test_token_files_round_trip_in_document_order(shuffling_spark, tmp_path):
    rows = [*generate_edge_case_documents(), (7, "b"), (7, "a"), (7, "a")]
    output_dir = tmp_path / "with space"
    df = documents(shuffling_spark, [*rows, (None, "no id")])
    path = resolve_vocabulary_path(WORD_VOCABULARY)
    write_token_files(df, str(output_dir), path, tokens_per_file=700)
    sorted_rows = sorted((doc_id, text or "") for doc_id, text in rows)
    ids = [
        [*get_reference_token_ids(WORD_VOCABULARY, text), 1] for _, text in sorted_rows
    ]
    offsets = accumulate(map(len, ids), initial=0)

    files = [
        TokenFile.from_bytes(file.read_bytes())
        for file in sorted(output_dir.glob("*.pfor"))
    ]
    assert np.concatenate([file.tokens.decode() for file in files]).tolist() == sum(
        ids, []
    )
    assert files[-1].ids_of(sorted_rows[-1][0]).tolist() == ids[-1]
    assert (
        read_token_manifest(shuffling_spark, str(output_dir)).count() == len(files) > 8
    )

    (output_dir / "tokens-left-by-a-lost-task.pfor").write_bytes(files[0].to_bytes())
    stored_rows = tuples(read_token_files(shuffling_spark, str(output_dir)))
    assert_same_rows(
        [
            (*metadata, np.frombuffer(content, "<u4").tolist())
            for *metadata, content in stored_rows
        ],
        [
            (doc_id, offset, len(doc_tokens), doc_tokens)
            for (doc_id, _), offset, doc_tokens in zip(sorted_rows, offsets, ids)
        ],
    )
    with pytest.raises(InputError, match="exists already"):
        write_token_files(df, str(output_dir), path)


def test_rejects_truncated_or_invalid_token_file():
    content = TokenFile.of_documents([(1, np.arange(300, dtype="<u4"))], 95).to_bytes()
    for corrupt_content in (content[:-1], b"", b"x" + content[1:]):
        with pytest.raises(ValueError, match="token file"):
            TokenFile.from_bytes(corrupt_content)
