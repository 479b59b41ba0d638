"""Exact corpus token counts, computed from a histogram of tokenized document lengths.

The corpus is tokenized once and all subsequent queries use the histogram. The distinct lengths sum to at most the
total token count, so the histogram for a corpus of ``n`` tokens has at most about ``sqrt(2 n)`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit

from chartreach.llm.texts import apply_text_udf
from chartreach.llm.tokens import TextEncoder
from chartreach.llm.workers import WorkerCachedObject
from chartreach.operators.ranking import cumulative_counts
from chartreach.sources.scratch import materialize
from chartreach.sources.tables import small_table


@dataclass(frozen=True)
class LengthHistogram:
    """Histogram of document lengths. ``rows`` has one row per distinct ``length``, with these columns:

    - ``documents``: number of documents of exactly that length;
    - ``documents_from`` and ``tokens_from``: suffix sums over documents of at least that length;
    - ``truncated_tokens``: tokens remaining if every document is truncated to that length;
    - ``quantile``: fraction of documents of at most that length;
    - ``total_documents`` and ``total_tokens``: corpus totals.
    """

    rows: DataFrame

    @classmethod
    def of_lengths(cls, lengths_df: DataFrame) -> LengthHistogram:
        """Build the histogram from a DataFrame with a ``length`` column and one row per document."""
        histogram_df = materialize(lengths_df.groupBy("length").count(), "lengths")
        counts_df = histogram_df.selectExpr(
            "length", "count AS documents", "count * length AS tokens"
        )
        cumulative_df = cumulative_counts(
            counts_df.unpivot("length", None, "unit", "count"), ["unit"], "length"
        )
        length_stats_df = cumulative_df.groupBy("length").agg(
            expr("max(count) FILTER (WHERE unit = 'documents') AS documents"),
            expr(
                "max(total - below) FILTER (WHERE unit = 'documents') AS documents_from"
            ),
            expr("max(total - below) FILTER (WHERE unit = 'tokens') AS tokens_from"),
            expr("max(total) FILTER (WHERE unit = 'documents') AS total_documents"),
            expr("max(total) FILTER (WHERE unit = 'tokens') AS total_tokens"),
        )
        truncated_tokens = expr("total_tokens - tokens_from + length * documents_from")
        quantile = expr(
            "(total_documents - documents_from + documents) / total_documents"
        )
        return cls(
            length_stats_df.withColumns(
                {"truncated_tokens": truncated_tokens, "quantile": quantile}
            )
        )

    def totals(self) -> DataFrame:
        """Return one row with total ``documents`` and ``tokens``, and the ``longest`` length (null if no documents)."""
        return self.rows.selectExpr(
            "zeroifnull(max(documents_from)) AS documents",
            "zeroifnull(max(tokens_from)) AS tokens",
            "max(length) AS longest",
        )

    def quantiles(self, probabilities: Sequence[float]) -> DataFrame:
        """Return exact quantiles: for each ``share``, the smallest ``length`` covering that fraction of documents."""
        if not all(0 <= p <= 1 for p in probabilities):
            raise ValueError("Shares must lie between 0 and 1")
        decimal_probabilities = array(
            *(lit(Decimal(str(p))) for p in probabilities)
        ).cast("array<decimal(16, 15)>")
        candidates_df = self.rows.withColumn(
            "share", explode(decimal_probabilities)
        ).where(
            "total_documents - documents_from + documents >= share * total_documents"
        )
        return candidates_df.groupBy(col("share").cast("double").alias("share")).agg(
            F.min("length").alias("length")
        )

    def truncation(self, context_limits: Sequence[int]) -> DataFrame:
        """Return ``documents_cut``, ``tokens_kept`` and ``tokens_lost`` when truncating at each ``context_limit``.

        Each result is derived from the suffix sums at the smallest length above the limit.
        """
        if any(limit < 0 for limit in context_limits):
            raise ValueError("Context limits cannot be negative")
        limits = sorted(set(context_limits))
        total_tokens = self.totals().first()["tokens"]
        exceeded_limits = F.filter(
            lit(limits).cast("array<long>"), lambda limit: limit < col("length")
        )
        over_limit_df = self.rows.select(
            explode(exceeded_limits).alias("context_limit"),
            "documents_from",
            "tokens_from",
        )
        defaults_df = small_table(
            self.rows.sparkSession,
            ((limit, 0, 0) for limit in limits),
            over_limit_df.schema,
        )
        truncation_df = (
            over_limit_df.union(defaults_df)
            .groupBy("context_limit")
            .agg(
                expr("max(documents_from) AS documents_cut"),
                expr(
                    "max(tokens_from) - context_limit * max(documents_from) AS tokens_lost"
                ),
            )
        )
        tokens_kept = (total_tokens - col("tokens_lost")).alias("tokens_kept")
        return truncation_df.select(
            "context_limit", "documents_cut", tokens_kept, "tokens_lost"
        )


def compute_length_histogram(
    documents_df: DataFrame, tokenizer_path: str
) -> LengthHistogram:
    """Compute the histogram of tokenized document lengths, excluding special tokens.

    Null or empty text has length 0, and rows are not deduplicated. Only the ``text`` column is read. Empty input
    produces an empty histogram.
    """
    encoder = WorkerCachedObject(documents_df.sparkSession, TextEncoder(tokenizer_path))
    length = apply_text_udf(
        lambda texts: pa.array(encoder.get().encode(texts).lengths), "long"
    )
    return LengthHistogram.of_lengths(documents_df.select(length.alias("length")))
