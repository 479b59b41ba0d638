"""Tests for the CRF against brute-force enumeration, and for the model on held-out texts in synthetic languages."""

import random
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pytest

from chartreach.llm.arrays import RaggedArray
from chartreach.llm.crf import LinearChainCrf, SequenceBatch
from chartreach.llm.language import fit_language_model
from tests.helpers import assert_same_rows, records, tuples
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_edge_case_documents,
    generate_text,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
RNG = np.random.default_rng(7)
CRF_MODEL = LinearChainCrf(RNG.normal(size=(3, 6)), RNG.normal(size=(3, 3)))
CHAINS = SequenceBatch(
    items=RaggedArray.from_lengths(RNG.integers(4, size=11), [2, 0, 5, 1, 3]),
    features=RaggedArray.from_lengths(RNG.integers(6, size=7), [2, 0, 4, 1]),
)


def compute_label_sequence_probabilities(crf, items):
    features = list(CHAINS.features)
    weights = {
        labels: np.exp(
            sum(
                crf.weights[label, features[item]].sum()
                for label, item in zip(labels, items)
            )
            + sum(crf.transitions[transition] for transition in pairwise(labels))
        )
        for labels in product(range(3), repeat=len(items))
    }
    return {
        labels: weight / sum(weights.values()) for labels, weight in weights.items()
    }


def test_marginals_match_brute_force_enumeration():
    expected = []
    for items in CHAINS.items:
        probs = compute_label_sequence_probabilities(CRF_MODEL, items).items()
        for position in range(len(items)):
            expected.append(
                [
                    sum(prob for labels, prob in probs if labels[position] == label)
                    for label in range(3)
                ]
            )
    assert CRF_MODEL.marginals(CHAINS) == pytest.approx(np.array(expected))


def test_gradients_match_finite_differences():
    true_labels = np.array([0, 1, 2, 2, 2, 0, 0, 1, 1, 1, 2])

    def log_likelihood(crf):
        sequences = zip(CHAINS.items, RaggedArray(true_labels, CHAINS.items.offsets))
        return sum(
            np.log(compute_label_sequence_probabilities(crf, items)[tuple(labels)])
            for items, labels in sequences
        )

    for name, gradient in zip(
        ("weights", "transitions"), CRF_MODEL.gradients(CHAINS, true_labels)
    ):
        step = 1e-6 * np.random.default_rng(8).normal(size=gradient.shape)
        perturbed = replace(CRF_MODEL, **{name: getattr(CRF_MODEL, name) + step})
        assert log_likelihood(perturbed) - log_likelihood(CRF_MODEL) == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    languages = ["aa"] * 600 + ["bb", "cc", "dd"] * 15
    rows = [
        (doc_id, generate_text(rng, 150, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]
    rows += [(-1, None, "ee"), (-2, "123", "ee"), (None, generate_text(rng, 50), None)]
    return fit_language_model(
        documents(spark, rows, LABELLED_SCHEMA), sample_size=80, steps=40
    )


def test_classifies_held_out_texts_including_rare_languages(spark, model):
    rng = random.Random(10)
    languages = [*SYLLABLES] * 30
    rows = [
        (doc_id, generate_text(rng, rng.randint(8, 200), lang), "wrong")
        for doc_id, lang in enumerate(languages)
    ]
    predictions_df = model.predict(documents(spark, rows, LABELLED_SCHEMA))
    assert_same_rows(
        tuples(predictions_df.where("score > 0.7").drop("score")), enumerate(languages)
    )
    assert model.languages == tuple(SYLLABLES)
    assert model.field.transitions.argmax(axis=1).tolist() == [0, 1, 2, 3]


def test_spans_split_at_language_boundaries_and_resolve_ambiguous_words_by_context(
    spark, model
):
    parts = {
        "bb": "Schungß verkeit en lichü geätz",
        "dd": "кони рать прика ловда",
        "cc": "eauç mentè en queoi éeux!",
    }
    text = "🌙 " + "\n".join(parts.values())
    spans_df = model.spans(
        documents(spark, [(0, "1 2"), (1, None), (2, text), (3, text)])
    ).drop("confidence")
    expected_spans = [
        (text.index(part), text.index(part) + len(part), lang)
        for lang, part in parts.items()
    ]
    assert tuples(spans_df) == [
        (doc_id, *span) for doc_id in (2, 3) for span in expected_spans
    ]


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*generate_edge_case_documents(), (None, "twice"), (None, "twice")]
    actual_df = model.predict(documents(spark, rows)).selectExpr(
        "doc_id", "lang_pred = 'und'", "score = 0", "score <= 1"
    )
    has_no_letters = [not any(map(str.isalpha, text or "")) for _, text in rows]
    assert_same_rows(
        tuples(actual_df),
        [(doc_id, flag, flag, True) for (doc_id, _), flag in zip(rows, has_no_letters)],
    )


def test_filter_drops_heavily_mixed_texts_and_unwanted_languages(spark, model):
    rng = random.Random(11)
    language_mixes = [["aa"], ["dd"], ["dd", "dd", "cc"], [*SYLLABLES], []]
    docs_df = documents(
        spark,
        enumerate(
            " ".join(generate_text(rng, 150, lang) for lang in mix)
            for mix in language_mixes
        ),
    )
    assert_same_rows(records(model.keep(docs_df)), records(docs_df.where("doc_id < 3")))
    assert_same_rows(
        tuples(model.keep(docs_df, wanted={"dd"}).select("doc_id")), [(1,), (2,)]
    )


@pytest.mark.parametrize("lang", [None, "aa"])
def test_keeps_all_texts_with_letters_when_trained_on_at_most_one_language(spark, lang):
    docs_df = documents(
        spark, [(1, "some words", lang), (2, "42", lang)], LABELLED_SCHEMA
    )
    model = fit_language_model(docs_df)
    assert_same_rows(
        tuples(model.predict(docs_df)), [(1, lang or "und", 1.0), (2, "und", 0.0)]
    )
    assert tuples(model.keep(docs_df).select("doc_id")) == [(1,)]
