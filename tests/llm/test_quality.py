"""Tests for document quality filtering. The low-quality texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from chartreach.llm.isolation_forest import IsolationForest, expected_path_length
from chartreach.llm.quality import (
    DEFAULT_THRESHOLD,
    choose_threshold,
    fit_quality_model,
)
from chartreach.llm.rule_statistics import STATISTICS, compute_rule_statistics
from chartreach.sources.tables import small_table
from tests.helpers import assert_same_rows, records, tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    generate_edge_case_documents,
    generate_text,
    rule_counts,
)

LABELS_SCHEMA = "doc_id long, quality int"
BASE_COUNTS = list(STATISTICS)[:5]


def generate_low_quality_text(rng):
    words = generate_words(rng, rng.randint(40, 200))
    variants = [
        " | ".join(words),
        "### ".join(words),
        "!! ".join(words).upper(),
        " buy ".join(words),
    ]
    return rng.choice([*variants, "".join(f"{word} " * 6 for word in words)])


def test_base_counts_match_reference_and_ngrams_do_not_cross_documents():
    rng = random.Random(1)
    fragments = [
        "a",
        "a",
        "a",
        "b ",
        "a ",
        " ",
        "\n",
        "\r\n",
        "#",
        "é🌙",
        "\x0b",
        "\xa0",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) * rng.randint(1, 3)
        for _ in range(500)
    ]
    texts += [*EDGE_CASE_TEXTS[1:], *["w " * num_words for num_words in (7, 8, 8, 9)]]
    statistics = compute_rule_statistics(pa.array(texts))
    assert list(zip(*(statistics[name] for name in BASE_COUNTS))) == list(
        map(rule_counts, texts)
    )


def test_additional_counts_match_known_values():
    statistics = compute_rule_statistics(
        pa.array(["BUY now, BUY 2 | é\n\n \nBUY!", "", "BUY! a a a b a b"])
    )
    additional_counts = {
        name: values.tolist()
        for name, values in statistics.items()
        if name not in BASE_COUNTS
    }
    assert additional_counts == {
        "n_lines": [2, 0, 1],
        "n_letters": [13, 0, 9],
        "n_upper_words": [3, 0, 1],
        "n_letterless_words": [2, 0, 0],
        "n_echo_words": [0, 0, 2],
        "n_repeat_pairs": [0, 0, 2],
        "top_word_count": [2, 0, 4],
    }


def test_outliers_have_shorter_paths_even_along_constant_training_feature():
    training_data = np.column_stack(
        [np.random.default_rng(0).normal(size=(2000, 2)), np.zeros(2000)]
    )
    forest = IsolationForest.fit(training_data, resolution=0.1)
    points = np.array([[0, 0, 0], [3, 0, 0], [30, 0, 0], [0, 0, 1e-3], [0, 0, 5]])
    centre, edge, outlier, small_deviation, large_deviation = forest.path_lengths(
        points
    )
    assert centre > edge > outlier
    assert small_deviation > 0.95 * centre > 2 * large_deviation
    assert [expected_path_length(size) for size in (0, 1, 2, 3)] == pytest.approx(
        [0, 0, 1, 5 / 3]
    )


def test_threshold_is_midpoint_between_classes_or_falls_back_to_default():
    def build_histogram(*bin_indices):
        return np.bincount(np.array(bin_indices, int), minlength=100)

    assert choose_threshold(
        build_histogram(30, 60, 60, 95), build_histogram(40, 81, 81, 90)
    ) == pytest.approx(0.71)
    assert choose_threshold(
        build_histogram(30, 90), build_histogram()
    ) == pytest.approx(0.91)
    assert choose_threshold(build_histogram(30), build_histogram()) == DEFAULT_THRESHOLD
    assert choose_threshold(build_histogram(), build_histogram(50)) == DEFAULT_THRESHOLD


def test_model_filters_unlabelled_documents_and_is_independent_of_partitioning(spark):
    rng = random.Random(2)
    rows = [
        (
            doc_id,
            (
                generate_low_quality_text(rng)
                if doc_id % 5 == 0
                else generate_text(rng, rng.randint(40, 300))
            ),
        )
        for doc_id in range(600)
    ]
    labels_df = small_table(
        spark, ((doc_id, int(doc_id % 5 > 0)) for doc_id in range(300)), LABELS_SCHEMA
    )
    docs_df = documents(spark, rows)
    model = fit_quality_model(docs_df, labels_df, sample_size=150)
    assert_same_rows(
        records(model.keep(docs_df)), records(docs_df.where("doc_id % 5 > 0"))
    )

    refitted = fit_quality_model(docs_df.repartition(5), labels_df, sample_size=150)
    assert (refitted.threshold, refitted.forest.trees.tobytes()) == (
        model.threshold,
        model.forest.trees.tobytes(),
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(1, None), (None, 1), (2, 0), (2, 1), (3, 0)]],
    ids=["none", "unusable"],
)
def test_applies_only_base_rules_to_edge_cases_without_positive_examples(spark, labels):
    unique_words = [f"w{i}" for i in range(70)]
    boundary_cases = [
        unique_words[:19],
        unique_words[:20],
        ["r"] * 30 + unique_words,
        ["r"] * 31 + unique_words[1:],
    ]
    rows = [
        *generate_edge_case_documents(),
        *enumerate(map(" ".join, boundary_cases)),
        *[(None, " ".join(unique_words))] * 2,
    ]
    docs_df = documents(spark, rows)
    verdicts_df = fit_quality_model(
        docs_df, small_table(spark, labels, LABELS_SCHEMA)
    ).judge(docs_df)

    expected = []
    for doc_id, text in rows:
        counts = rule_counts(text)
        base_failed = counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        expected.append((doc_id, *counts, base_failed, not base_failed))
    assert_same_rows(
        tuples(verdicts_df.select("doc_id", *BASE_COUNTS, "base_failed", "kept")),
        expected,
    )
