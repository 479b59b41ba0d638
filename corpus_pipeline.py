"""Build training sequences from raw documents: quality filtering, language ID, near-deduplication and packing.

Each stage takes a session, the previous stage's output and the data directory. The three filters preserve
their input columns, regardless of name. Every stage returns an empty result for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chartreach.llm.language import fit_language_model
from chartreach.llm.minhash import JaccardSimilarity
from chartreach.llm.near_duplicates import drop_near_duplicates
from chartreach.llm.packing import pack_sequences, explode_sequence_pieces
from chartreach.llm.quality import fit_quality_model
from chartreach.llm.queries import BYTE_VOCABULARY, read_corpus_table
from chartreach.llm.tokens import resolve_vocabulary_path
from chartreach.session import build_session
from chartreach.sources.scratch import materialize

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive documents, and those found anomalous based on the ``labels`` table."""
    return fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels")).keep(
        docs
    )


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no dominant language. Rows with a null ``lang`` follow the same rules."""
    return fit_language_model(docs).keep(docs)


def filter_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near-duplicates and repeated rows, keeping one row with the lowest ID per group."""
    return drop_near_duplicates(docs, JaccardSimilarity(shingle_words=5, percent=80))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return the position of each document piece."""
    return explode_sequence_pieces(
        pack_sequences(docs, resolve_vocabulary_path(BYTE_VOCABULARY))
    )


STAGES: list[Stage] = [
    ("quality_rules", filter_by_quality),
    ("language_id", filter_by_language),
    ("near_duplicates", filter_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    return _apply(spark, sf_dir, STAGES)


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the packed sequences with their token IDs. ``run`` lists the pieces of these same sequences."""
    return pack_sequences(
        _apply(spark, sf_dir, STAGES[:-1]), resolve_vocabulary_path(BYTE_VOCABULARY)
    )


def _apply(spark: SparkSession, sf_dir: str, stages: list[Stage]) -> DataFrame:
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "data", help="a folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output",
        help="a new Parquet folder for the packed sequences, with their token ids",
    )
    args = parser.parse_args()
    training_sequences(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
