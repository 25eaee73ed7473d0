"""Clean a document table and pack it for training.

Each stage works on what the one before kept and returns the columns of
``documents``; the last returns the packed sequences.  Texts may be null or empty:
such documents pass all filters and become sequences' shortest pieces.  Ids may be
missing or repeated: every row counts as a document of its own.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.llm import decontamination, near_duplicates, packing, substrings, toxicity
from gradeflow.llm.tables import keep, numbered

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def row_by_row(stage: Stage) -> Stage:
    """Let a stage that tells documents apart by id take any rows.

    If ids are missing or repeated, the rows are numbered in the order of their ids,
    the stage sees those numbers, and what it returns gets the given ids back.
    """
    @wraps(stage)
    def whole(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
            return stage(spark, docs, sf_dir)
        ordered = docs.select(F.struct("*").alias("document")).orderBy(F.asc_nulls_last("document.doc_id"))
        rows = keep(numbered(ordered, "row"), "numbered-documents")
        own = rows.select(F.col("document").withField("doc_id", F.col("row")).alias("document")).select("document.*")
        found = stage(spark, keep(own, "documents-by-row"), sf_dir).select(F.col("doc_id").alias("row"), F.struct("*").alias("kept"))
        given = rows.select("row", F.col("document.doc_id").alias("given"))
        return found.join(given, "row").select(F.col("kept").withField("doc_id", F.col("given")).alias("kept")).select("kept.*")
    return whole


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are likelier toxic than not."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity_of(F.col("text"), model) < 0.5)


@row_by_row
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    first = near_duplicates.near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first.hint("merge"), "doc_id", "left_semi").select(docs.columns)


@row_by_row
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents that held nothing else go."""
    cut = substrings.remove_repeats(docs, keep_layout=True).where("n_removed = 0 or n_removed < n_words")
    rest = docs.select([c for c in docs.columns if c not in ("text", "n_chars")])
    texts = cut.select("doc_id", F.col("kept_text").alias("text"), F.length("kept_text").cast(docs.schema["n_chars"].dataType).alias("n_chars"))
    return rest.hint("merge").join(texts, "doc_id").select(docs.columns)


@row_by_row
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of at most 4096, by the vocabulary in the folder TOKENIZER_DIR."""
    pieces = packing.tokenize_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packing.packed_sequences(keep(pieces, "pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
