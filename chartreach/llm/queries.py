"""Predefined queries built on the corpus operators. Each takes a SparkSession and a directory of Parquet tables.

Vocabulary files are loaded from ``TOKENIZER_DIR``. Queries that write data use a new scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size

from chartreach.llm.language import fit_language_model
from chartreach.llm.minhash import JaccardSimilarity
from chartreach.llm.near_duplicates import find_near_duplicate_groups
from chartreach.llm.packing import pack_sequences, explode_sequence_pieces
from chartreach.llm.quality import fit_quality_model
from chartreach.llm.sentence_pieces import encode_pieces
from chartreach.llm.token_counts import compute_length_histogram
from chartreach.llm.token_files import read_token_files, write_token_files
from chartreach.llm.tokens import resolve_vocabulary_path
from chartreach.llm.vector_search import find_nearest_vectors
from chartreach.sources.scratch import scratch_folder
from chartreach.sources.tables import scan_parquet, table_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return scan_parquet(spark, table_path(data_dir, table_name))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the base rules and the isolation forest."""
    documents = read_corpus_table(spark, data_dir, "documents")
    predictions = fit_quality_model(
        documents, read_corpus_table(spark, data_dir, "labels")
    ).judge(documents)
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return predictions.select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the location of each document piece."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return explode_sequence_pieces(
        pack_sequences(documents, resolve_vocabulary_path(BYTE_VOCABULARY))
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_vectors(
        embeddings, embeddings.where(col("vec_id") % 20 == 0), k=20
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    encoded = encode_pieces(
        read_corpus_table(spark, data_dir, "documents"),
        resolve_vocabulary_path(PIECE_VOCABULARY),
        verify=True,
    )
    return encoded.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "restored"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read them back and return each document's offset, length and checksum."""
    output_dir = scratch_folder(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        output_dir,
        resolve_vocabulary_path(WORD_VOCABULARY),
    )
    stored_tokens = read_token_files(spark, output_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using 3-word shingles and an 85% Jaccard similarity threshold."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"),
        JaccardSimilarity(shingle_words=3, percent=85),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained with 25% of the documents held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = fit_language_model(documents.where(~is_held_out)).predict(documents)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each token length, return the document count, suffix sums and tokens remaining at that context limit."""
    return compute_length_histogram(
        read_corpus_table(spark, data_dir, "documents"),
        resolve_vocabulary_path(BYTE_VOCABULARY),
    ).rows
