"""Tests for the built-in corpus queries and the corpus pipeline, on sample and empty tables."""

import random
import zlib
from collections import Counter
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from chartreach.llm import queries
from chartreach.llm.tokens import resolve_vocabulary_path
from chartreach.parallelism import run_concurrently
from chartreach.sources.scratch import materialize
from tests.helpers import assert_same_rows, group_rows, records, tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    checksum,
    brute_force_near_duplicates,
    documents,
    get_reference_token_ids,
    generate_text,
    rule_counts,
)

QUERIES = [
    queries.quality_verdicts,
    queries.packed_pieces,
    queries.nearest_embeddings,
    queries.sentence_piece_ids,
    queries.stored_token_ids,
    queries.near_duplicate_components,
    queries.language_predictions,
    queries.token_length_histogram,
    corpus_pipeline.run,
]


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column].to_pylist())))


def run_all_queries(spark, data_dir):
    def run_query(query):
        return records(query(spark, data_dir))

    return dict(
        zip(
            QUERIES,
            run_concurrently(spark, [partial(run_query, query) for query in QUERIES]),
        )
    )


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    return run_all_queries(spark, sample_dir)


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_column_by_id(sample_dir, "documents", "text")


def test_quality_counts_match_reference_and_verdicts_match_labels(
    results, sample_dir, texts
):
    verdicts = results[queries.quality_verdicts]
    labels = read_column_by_id(sample_dir, "labels", "quality")
    counts = (tuple(row.values())[:6] for row in verdicts)
    assert_same_rows(
        counts, ((doc_id, *rule_counts(text)) for doc_id, text in texts.items())
    )
    confusion_matrix = Counter(
        (labels.get(row["doc_id"]), row["kept"])
        for row in verdicts
        if not row["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_packed_chunks_cover_all_documents_with_low_padding(results, texts):
    chunks = results[queries.packed_pieces]
    expected = []
    for doc_id, text in texts.items():
        ids = [*get_reference_token_ids(queries.BYTE_VOCABULARY, text), 1]
        windows = {
            start: ids[start : start + 2048] for start in range(0, len(ids), 2048)
        }
        expected += [
            (doc_id, start, len(window), checksum(window), len(ids))
            for start, window in windows.items()
        ]
    assert_same_rows((tuple(chunk.values())[:5] for chunk in chunks), expected)
    sequence_lengths = [
        sum(chunk["length"] for chunk in seq)
        for seq in group_rows(chunks, "sequence_id").values()
    ]
    assert 0.98 * 2048 < np.mean(sequence_lengths) <= max(sequence_lengths) <= 2048


def test_nearest_neighbours_have_exact_scores_and_high_recall(results, sample_dir):
    vectors = read_column_by_id(sample_dir, "embeddings", "embedding")
    valid_vectors = {
        vec_id: np.array(vec)
        for vec_id, vec in vectors.items()
        if vec and None not in vec
    }
    neighbours_by_query = group_rows(results[queries.nearest_embeddings], "query_id")
    hit_counts = []
    assert set(neighbours_by_query) == {
        vec_id for vec_id in valid_vectors if vec_id % 20 == 0
    }
    for query_id, rows in neighbours_by_query.items():
        scores = {
            vec_id: vec @ valid_vectors[query_id]
            for vec_id, vec in valid_vectors.items()
            if vec_id != query_id
        }
        assert [
            row["rank"] for row in sorted(rows, key=lambda row: -row["score"])
        ] == list(range(1, 21))
        assert [row["score"] for row in rows] == pytest.approx(
            [scores[row["vec_id"]] for row in rows], abs=1e-12
        )
        hit_counts.append(
            len(
                {row["vec_id"] for row in rows}
                & set(sorted(scores, key=scores.get)[-20:])
            )
        )
    assert np.mean(hit_counts) >= 0.9 * 20


def test_sentence_piece_ids_match_reference_tokenizer(results, texts):
    tokenizer = SentencePieceProcessor(
        model_file=resolve_vocabulary_path(queries.PIECE_VOCABULARY)
    )
    encoded = zip(texts, tokenizer.encode([text or "" for text in texts.values()]))
    expected = [(doc_id, len(ids), ids, True) for doc_id, ids in encoded]
    assert (
        sorted(tuple(row.values()) for row in results[queries.sentence_piece_ids])
        == expected
    )


def test_token_ids_are_stored_contiguously(results, texts):
    ids = [
        [*get_reference_token_ids(queries.WORD_VOCABULARY, text), 1]
        for text in texts.values()
    ]
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(checksum, ids)
    )
    assert_same_rows(results[queries.stored_token_ids], expected)


def test_near_duplicate_components_match_brute_force(results, texts):
    assert_same_rows(
        results[queries.near_duplicate_components],
        brute_force_near_duplicates(texts, 3, 85),
    )


def test_predicts_language_of_held_out_documents(results, sample_dir, texts):
    languages = read_column_by_id(sample_dir, "documents", "lang")
    predictions = results[queries.language_predictions]
    held_out = {row["doc_id"]: row for row in predictions if row["held_out"]}
    assert set(held_out) == {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    eval_ids = [doc_id for doc_id in held_out if languages[doc_id] and texts[doc_id]]
    assert (
        np.mean(
            [held_out[doc_id]["lang_pred"] == languages[doc_id] for doc_id in eval_ids]
        )
        >= 0.98
    )


def test_token_length_histogram_counts_all_documents(results, texts):
    length_counts = Counter(
        len(get_reference_token_ids(queries.BYTE_VOCABULARY, text))
        for text in texts.values()
    )
    assert {
        row["length"]: row["documents"]
        for row in results[queries.token_length_histogram]
    } == length_counts


def test_queries_return_no_rows_for_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}").empty_table(), tmp_path / name
        )
    assert run_all_queries(spark, str(tmp_path)) == {query: [] for query in QUERIES}


def test_pipeline_packs_deduplicated_high_quality_documents(results, texts):
    passing_texts = {
        row["doc_id"]: texts[row["doc_id"]]
        for row in results[queries.quality_verdicts]
        if row["kept"]
    }
    deduped_ids = {
        doc_id
        for doc_id, _, _, is_kept in brute_force_near_duplicates(passing_texts, 5, 80)
        if is_kept
    }
    packed_ids = {chunk["doc_id"] for chunk in results[corpus_pipeline.run]}
    assert packed_ids <= deduped_ids and len(packed_ids) >= 0.995 * len(deduped_ids)


def test_training_sequences_contain_token_ids_of_packed_chunks(
    spark, sample_dir, results, texts
):
    packed_chunks = results[corpus_pipeline.run]
    sequences = records(corpus_pipeline.training_sequences(spark, sample_dir))
    tokens = {
        row["sequence_id"]: np.frombuffer(row["token_ids"], "<u4") for row in sequences
    }
    assert sum(row["n_tokens"] for row in sequences) == sum(
        chunk["length"] for chunk in packed_chunks
    )
    for doc_id, chunks in group_rows(
        sorted(packed_chunks, key=lambda chunk: chunk["start"]), "doc_id"
    ).items():
        ids = np.concatenate(
            [
                tokens[chunk["sequence_id"]][chunk["offset"] :][: chunk["length"]]
                for chunk in chunks
            ]
        )
        assert ids.tolist() == [
            *get_reference_token_ids(queries.BYTE_VOCABULARY, texts[doc_id]),
            1,
        ]


def test_each_pipeline_stage_drops_only_expected_rows(spark, tmp_path):
    # The low-quality and duplicate documents are synthetic.
    rng = random.Random(14)
    clean = [
        (doc_id, generate_text(rng, rng.randint(150, 400), lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 30)
    ]
    clean += [
        (200, generate_text(rng, 20_000), None),
        (None, generate_text(rng, 200), "aa"),
    ]
    low_quality = [
        (300 + i, text, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "again and again " * 40])
    ]
    low_quality += [
        (400 + i, " | ".join(generate_text(rng, 99).split()), "aa") for i in range(10)
    ]
    mixed_language = [
        (500, " ".join(generate_text(rng, 80, lang) for lang in SYLLABLES), None)
    ]
    duplicates = [
        clean[0],
        (600, clean[1][1], "bb"),
        (601, clean[2][1] + " the end", "cc"),
    ]
    labels = {"doc_id": [*range(100), *range(400, 405)], "quality": [1] * 100 + [0] * 5}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")

    schema = "doc_id long, text string, lang string"
    docs_df = documents(
        spark, clean + low_quality + mixed_language + duplicates, schema
    )
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES,
        [clean + mixed_language + duplicates, clean + duplicates, clean],
    ):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        assert_same_rows(records(docs_df), records(documents(spark, expected, schema)))
    token_counts_df = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
        .groupBy("doc_id")
        .sum("length")
    )
    assert_same_rows(
        tuples(token_counts_df),
        [
            (row[0], len(get_reference_token_ids(queries.BYTE_VOCABULARY, row[1])) + 1)
            for row in clean
        ],
    )
