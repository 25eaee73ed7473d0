"""Jobs over the corpus tables: each reads its table, applies one operator and
returns one row per document, vector, piece or match."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.llm import (
    decontamination,
    embedding_duplicates,
    language_id,
    language_model,
    license_scan,
    near_duplicates,
    packing,
    substrings,
    target_sampling,
    token_files,
    toxicity,
    whitening,
)
from gradeflow.llm.tables import fold, keep
from gradeflow.session import new_run_dir


def _read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in documents, with scores and spans."""
    return decontamination.find_leaks(_read(spark, tables, "documents"), _read(spark, tables, "benchmark"))


def packed_pieces(spark: SparkSession, tables: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.tokenize_pieces(_read(spark, tables, "documents"), path)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(keep(digests, "pieces"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    documents, labels = _read(spark, tables, "documents"), _read(spark, tables, "labels")
    model = toxicity.fit_toxicity(documents, labels.where(fold("doc_id", 5) != 0))
    scored = documents.select("doc_id", toxicity.toxicity_of(F.col("text"), model).alias("score"))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicate documents by four-word shingles, and the one to keep."""
    found = near_duplicates.near_duplicates(_read(spark, tables, "documents"), shingle_words=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    return substrings.remove_repeats(_read(spark, tables, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicate vectors of one label, their links, and the one to keep."""
    found = embedding_duplicates.near_duplicate_vectors(_read(spark, tables, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    documents = _read(spark, tables, "documents")
    model = language_id.fit_languages(documents.where(fold("doc_id", 3) != 1))
    return language_id.identify_languages(documents, model).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """License notices in documents, with coverage and place."""
    return license_scan.find_licenses(_read(spark, tables, "documents"))


def text_log_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probability of every document, learned from nine tenths of them."""
    documents = _read(spark, tables, "documents").withColumn("learn", fold("doc_id", 10) != 0)
    return language_model.score_texts(documents).select(
        "doc_id", (fold("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def documents_like_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's likeness to the benchmark's words, and the tenth of them that is drawn by it."""
    return target_sampling.draw_like_target(_read(spark, tables, "documents"), _read(spark, tables, "benchmark"))


def stored_token_ids(spark: SparkSession, tables: str, folder: str | None = None, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents' token ids as a token store and tell where it holds each document."""
    folder = folder or new_run_dir(spark, "token-files")
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(_read(spark, tables, "documents"), folder, path)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Embeddings on their 32 main directions, each with variance 1."""
    vectors = _read(spark, tables, "embeddings")
    return whitening.whiten(vectors.select("vec_id", whitening.whole_steps(F.col("embedding")).alias("x")))
