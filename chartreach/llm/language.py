"""Word-level language identification with a linear-chain conditional random field.

Forward-backward assigns every word a probability for each language, so code-switched text is labelled span by
span. A document's language is the one with the largest expected share of its letters.

Training only needs document-level labels. Word spans from different documents are concatenated into synthetic
code-switched sequences, from which the model learns both its transition and feature weights.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    greatest,
    inline,
    lit,
    pmod,
    substring,
    xxhash64,
)

from chartreach.llm.arrays import RaggedArray, lengths_to_offsets, mark_run_starts
from chartreach.llm.crf import LinearChainCrf, SequenceBatch
from chartreach.llm.sampling import take_bounded_sample
from chartreach.llm.texts import CHUNK_BYTES, as_struct, apply_text_udf, sanitized_text
from chartreach.llm.word_features import (
    FEATURE_BITS,
    NormalizedWords,
    Lexicon,
    extract_word_features,
)
from chartreach.operators.projection import compute_once

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_MEAN_RUN_WORDS = 20
_RUNS_PER_SEQUENCE = 3
_SEQUENCES_PER_BATCH = 100
_SPANS_TYPE = "array<struct<start: long, end: long, lang: string, confidence: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """A language identifier. Predictions use only the text, so null or duplicate ids have no effect on them."""

    languages: tuple[str, ...]
    lexicon: Lexicon
    field: LinearChainCrf

    def predict(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` (that language's share of the letters) for each input row.

        Text that is null or has no letters is labelled ``und`` with score 0. Ties go to the language that sorts first.
        """
        return documents.select(
            "doc_id", self._prediction().alias("prediction")
        ).select("doc_id", "prediction.*")

    def keep(
        self,
        documents: DataFrame,
        min_score: float = 0.4,
        wanted: Collection[str] | None = None,
    ) -> DataFrame:
        """Filter to rows whose predicted language is in ``wanted`` and scores at least ``min_score``.

        The defaults allow every language and keep bilingual text, but drop text evenly mixed across more languages.
        Text without letters is always dropped. Columns are unchanged.
        """

        def passes_filter(texts: pa.Array) -> pa.Array:
            langs, scores = self._classify(texts)
            return pa.array(
                (scores > 0)
                & (scores >= min_score)
                & (wanted is None or np.isin(langs, list(wanted)))
            )

        return documents.where(
            apply_text_udf(passes_filter, "boolean", self._chunk_bytes)
        )

    def spans(self, documents: DataFrame) -> DataFrame:
        """Return one row per monolingual span: ``doc_id``, ``start``, ``end``, ``lang`` and ``confidence``.

        Positions are zero-based code point offsets, and ``end`` is exclusive. The confidence is the mean
        probability over the span's words. Text without letters produces no rows.
        """
        spans = apply_text_udf(self._stretches, _SPANS_TYPE, self._chunk_bytes).alias(
            "spans"
        )
        return documents.select("doc_id", spans).select("doc_id", inline("spans"))

    @property
    def _chunk_bytes(self) -> int:
        """Chunk size in bytes, scaled down because task memory grows with word count times language count."""
        return 4 * CHUNK_BYTES // max(4, len(self.languages))

    def _prediction(self) -> Column:
        def predict_batch(texts: pa.Array) -> pa.Array:
            return as_struct(dict(zip(("lang_pred", "score"), self._classify(texts))))

        return apply_text_udf(
            predict_batch, "lang_pred string, score double", self._chunk_bytes
        )

    def _label(self, texts: pa.Array) -> tuple[NormalizedWords, np.ndarray]:
        words = NormalizedWords.of(texts)
        return words, self.field.marginals(
            SequenceBatch(words.ids, extract_word_features(words, self.lexicon))
        )

    def _classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, marginals = self._label(texts)
        word_lengths = words.spellings.lengths[words.ids.values]
        doc_indices = words.ids.owners()
        letter_counts = np.array(
            [
                np.bincount(doc_indices, probs * word_lengths, len(texts))
                for probs in marginals.T
            ]
        )
        langs = np.where(
            words.ids.lengths > 0,
            np.array(self.languages)[letter_counts.argmax(axis=0)],
            UNDETERMINED,
        )
        return langs, np.minimum(
            letter_counts.max(axis=0) / np.maximum(words.ids.sums(word_lengths), 1), 1
        )

    def _stretches(self, texts: pa.Array) -> pa.Array:
        words, marginals = self._label(texts)
        labels = marginals.argmax(axis=1)
        doc_indices = words.ids.owners()
        span_starts = np.flatnonzero(
            mark_run_starts(labels) | mark_run_starts(doc_indices)
        )
        span_lengths = np.diff(span_starts, append=len(labels))

        text_bytes = RaggedArray.from_strings(texts)
        char_offsets = lengths_to_offsets(text_bytes.values & 0xC0 != 0x80)
        doc_starts = char_offsets[text_bytes.offsets[doc_indices[span_starts]]]
        span_fields = {
            "start": char_offsets[words.all_words.starts[words.chosen][span_starts]]
            - doc_starts,
            "end": char_offsets[
                words.all_words.stops[words.chosen][span_starts + span_lengths - 1]
            ]
            - doc_starts,
            "lang": pa.array(self.languages).take(labels[span_starts]),
            "confidence": np.add.reduceat(marginals.max(axis=1), span_starts)
            / span_lengths,
        }
        return pa.ListArray.from_arrays(
            span_starts.searchsorted(words.ids.offsets), as_struct(span_fields)
        )


def fit_language_model(
    documents: DataFrame,
    sample_size: int = 4000,
    passage_chars: int = 1000,
    steps: int = 100,
) -> LanguageModel:
    """Train on the ``text`` and non-null ``lang`` of at most ``sample_size`` documents, roughly balanced across
    languages. Each document contributes one passage of up to ``passage_chars`` characters from anywhere in its text.

    If no labelled text contains a letter, the model has the single language ``und`` and assigns it to every word.
    """
    texts_df = documents.select(
        col("lang").cast("string").alias("lang"), sanitized_text().alias("text")
    )
    labelled_df = texts_df.where(col("lang").isNotNull())
    counts = dict(labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The lang column has more than {MAX_LANGUAGES} values")

    start = pmod(
        xxhash64("text"), greatest(F.length("text") - passage_chars + 1, lit(1))
    )
    passages_df = compute_once(
        labelled_df, text=substring("text", start + 1, passage_chars)
    )
    count_by_lang = create_map(
        *(lit(item) for pair in counts.items() for item in pair)
    ).cast("map<string, long>")
    population = len(counts) * count_by_lang[col("lang")]
    sample = take_bounded_sample(
        passages_df.where(col("text").rlike(r"\p{L}")), sample_size, population
    )

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    lexicon = Lexicon.of_passages(sample["text"].combine_chunks(), labels)
    batches = _generate_code_switched_batches(
        sample["text"], labels, lexicon, steps if len(languages) > 1 else 0
    )
    crf = LinearChainCrf.fit(batches, max(len(languages), 1), 2**FEATURE_BITS)
    return LanguageModel(tuple(languages) or (UNDETERMINED,), lexicon, crf)


def _generate_code_switched_batches(
    passages: pa.ChunkedArray, labels: np.ndarray, lexicon: Lexicon, num_batches: int
) -> Iterator[tuple[SequenceBatch, np.ndarray]]:
    rng = np.random.default_rng(0)
    passage_bytes = passages.cast(pa.binary()).to_pylist()

    def sample_span(passage_idx: int) -> list[bytes]:
        words = passage_bytes[passage_idx].split()
        length = rng.geometric(1 / _MEAN_RUN_WORDS)
        start = rng.integers(max(len(words) - length, 0) + 1)
        return words[start : start + length]

    for _ in range(num_batches):
        sampled_indices = rng.integers(
            len(labels), size=(_SEQUENCES_PER_BATCH, _RUNS_PER_SEQUENCE)
        )
        sequences = [
            [sample_span(passage_idx) for passage_idx in indices]
            for indices in sampled_indices
        ]
        texts = pa.array(
            [b" ".join(word for span in spans for word in span) for spans in sequences],
            pa.string(),
        )
        word_labels = labels[sampled_indices.ravel()].repeat(
            [len(span) for spans in sequences for span in spans]
        )
        words = NormalizedWords.of(texts)
        yield SequenceBatch(
            words.ids, extract_word_features(words, lexicon)
        ), word_labels[words.chosen]
