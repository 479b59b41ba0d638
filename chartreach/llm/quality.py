"""Quality filtering: two fixed rules, then an isolation forest on rule statistics.

The forest is trained on a bounded sample of good documents. Its threshold is chosen to minimize
misclassifications across all labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col

from chartreach.llm.isolation_forest import IsolationForest
from chartreach.llm.rule_statistics import STATISTICS, compute_rule_statistics
from chartreach.llm.sampling import take_bounded_sample
from chartreach.llm.texts import as_struct, apply_text_udf, select_id_and_text
from chartreach.operators.joins import join_lookup
from chartreach.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Fallback threshold for when the labels include no good documents or no bad ones.
DEFAULT_THRESHOLD = 0.65
# Thresholds are multiples of 1 / SCORE_BINS, which bounds the size of the histogram they are chosen from.
SCORE_BINS = 1000
# Minimum range assumed when splitting on a rate feature, so much smaller differences rarely isolate a document.
RATE_RESOLUTION = 0.25

_STATISTICS_TYPE = ", ".join(f"{name} long" for name in STATISTICS)

Statistics = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    forest: IsolationForest
    threshold: float

    def judge(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, the rule statistics, ``base_failed``, ``kept`` and ``anomaly_score`` per input row.

        A document fails the base rules if it has fewer than 20 words (including null or empty text), or if over
        30% of its words are in repeated windows. It is kept if it passes both rules and scores below the threshold.
        The result depends only on the text, so null or duplicate ids and other columns have no effect.
        """
        return documents.select("doc_id", self._verdict().alias("verdict")).select(
            "doc_id", "verdict.*"
        )

    def keep(self, documents: DataFrame) -> DataFrame:
        """Filter to the rows that ``judge`` marks as kept, with all columns unchanged. Requires no shuffle."""
        return documents.where(self._verdict()["kept"])

    def _verdict(self) -> Column:
        def classify_batch(texts: pa.Array) -> pa.Array:
            statistics = compute_rule_statistics(texts)
            base_failed = fails_base_rules(statistics)
            scores = self.forest.anomaly_scores(compute_rate_features(statistics))
            keep_mask = ~base_failed & (scores < self.threshold)
            return as_struct(
                {
                    **statistics,
                    "base_failed": base_failed,
                    "kept": keep_mask,
                    "anomaly_score": scores,
                }
            )

        return apply_text_udf(
            classify_batch,
            f"{_STATISTICS_TYPE}, base_failed boolean, kept boolean, anomaly_score double",
        )


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, sample_size: int = 20_000
) -> QualityModel:
    """Fit a model on the documents that have a ``quality`` label (1 for good, 0 for bad) and pass the base rules.

    The forest is trained on at most ``sample_size`` good examples, and the threshold is tuned on all examples.
    Null and conflicting labels are ignored. With fewer than two good examples, the model detects no anomalies
    and only the base rules apply.
    """
    mean_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    labelled = join_lookup(
        select_id_and_text(documents),
        mean_labels.where(col("quality").isin(0, 1)),
        ["doc_id"],
    )
    statistics_col = apply_text_udf(
        lambda texts: as_struct(compute_rule_statistics(texts)), _STATISTICS_TYPE
    )
    statistics_df = labelled.select(
        (col("quality") == 1).alias("good"), statistics_col.alias("counts")
    ).select("good", "counts.*")
    examples = materialize(
        statistics_df.where(~fails_base_rules(statistics_df)), "labelled"
    )

    good_examples = examples.where("good").select(*STATISTICS)
    sample = take_bounded_sample(good_examples, sample_size, good_examples.count())
    forest = IsolationForest.fit(
        compute_rate_features(_as_arrays(sample)),
        points_per_tree=1024,
        resolution=RATE_RESOLUTION,
    )
    return QualityModel(
        forest, choose_threshold(*_compute_score_histograms(forest, examples))
    )


def fails_base_rules(statistics: Statistics | DataFrame) -> np.ndarray | Column:
    num_words = statistics["n_words"]
    return (num_words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEATED_PERCENT * num_words
    )


def compute_rate_features(statistics: Statistics) -> np.ndarray:
    """Build the forest's feature matrix by normalizing each document's counts to length-independent rates."""

    def compute_rate(numerator: str, denominator: str) -> np.ndarray:
        return statistics[numerator] / np.maximum(statistics[denominator], 1)

    per_word = (
        "n_symbols",
        "n_upper_words",
        "n_letterless_words",
        "n_echo_words",
        "n_repeat_pairs",
        "top_word_count",
    )
    per_character = ("n_symbols", "n_letters")
    return np.column_stack(
        [
            np.log1p(compute_rate("word_chars", "n_words")),
            compute_rate("n_dup_lines", "n_lines"),
            *(compute_rate(name, "n_words") for name in per_word),
            *(compute_rate(name, "word_chars") for name in per_character),
        ]
    )


def choose_threshold(good_counts: np.ndarray, bad_counts: np.ndarray) -> float:
    """Choose the rejection threshold from the anomaly score histograms of good and bad documents.

    If several thresholds tie for the fewest misclassifications, use the median one to leave a margin on both sides.
    """
    if not good_counts.any():
        return DEFAULT_THRESHOLD
    if not bad_counts.any():
        return max(
            DEFAULT_THRESHOLD,
            (int(np.flatnonzero(good_counts)[-1]) + 1) / len(good_counts),
        )
    errors = np.cumsum(bad_counts) + good_counts.sum() - np.cumsum(good_counts)
    # A score of 0.5 or less means that a document is no easier to isolate than any other.
    first_anomalous_bin = len(good_counts) // 2
    best_bins = first_anomalous_bin + np.flatnonzero(
        errors[first_anomalous_bin:] == errors[first_anomalous_bin:].min()
    )
    return (int(best_bins[len(best_bins) // 2]) + 1) / len(good_counts)


def _compute_score_histograms(
    forest: IsolationForest, examples: DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    def compute_score_bins(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bin_indices = (
                forest.anomaly_scores(compute_rate_features(_as_arrays(batch)))
                * SCORE_BINS
            ).astype(np.int64)
            yield pa.record_batch({"good": batch["good"], "step": bin_indices})

    histograms = {
        True: np.zeros(SCORE_BINS, np.int64),
        False: np.zeros(SCORE_BINS, np.int64),
    }
    scored = examples.mapInArrow(compute_score_bins, "good boolean, step long")
    for is_good, bin_index, count in scored.groupBy("good", "step").count().collect():
        histograms[is_good][bin_index] = count
    return histograms[True], histograms[False]


def _as_arrays(table: pa.Table | pa.RecordBatch) -> Statistics:
    return {name: table[name].to_numpy() for name in STATISTICS}
