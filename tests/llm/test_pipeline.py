"""The whole cleaning pipeline on made-up documents, and the splits of the corpus jobs."""

import random
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gradeflow.llm import language_model, queries, substrings

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, kept string, given int, n long"


def words(n, seed):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(10_000)}" for _ in range(n))


def write_tables(spark, folder, rows):
    extra = ("en", "web", 1, 7, "x", 3, 4)
    spark.createDataFrame([(i, text, *extra) for i, text in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int("zorx" in (text or ""))) for i, text in rows if i is not None]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, words(40, 999))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


@pytest.mark.parametrize("odd", [False, True])
def test_every_clean_document_is_packed_once(spark, scratch, odd):
    passage = words(60, 500)
    rows = [(i, words(80, i)) for i in range(60)]
    rows += [(100 + i, words(40, 100 + i) + " zorx zorx zorx zorx") for i in range(40)]
    rows += [(200, rows[0][1]), (201, rows[1][1] + " more"), (202, words(50, 202) + " " + words(40, 999)),
             (203, words(50, 203) + " " + passage), (204, passage + " " + words(50, 204)), (205, None), (206, "")]
    want = Counter([*range(60), 203, 204, 205, 206])
    if odd:
        rows += [(None, words(70, 301)), (None, words(70, 302)), (5, words(70, 303)), (None, rows[2][1]), (202, words(70, 304)), (None, words(40, 999))]
        want += Counter([None, None, 5, 202])
    write_tables(spark, scratch, rows)
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert Counter(i for r in packed for i in r["doc_ids"]) == want
    assert all(len(r["ids"]) == 4 * r["n_tokens"] <= 4 * 4096 for r in packed)


def test_an_empty_corpus_gives_no_sequences(spark, scratch):
    write_tables(spark, scratch, [])
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_operators_take_joined_frames_and_missing_ids(spark):
    passage = words(30, 1)
    left = spark.createDataFrame([(None, passage + " a"), (3, passage), (4, passage + " b"), (None, "c")], "doc_id long, text string")
    joined = left.join(spark.range(1).withColumnRenamed("id", "one"), F.lit(True)).withColumn("learn", F.lit(True))
    cut = substrings.remove_repeats(joined).collect()
    assert sorted((r["doc_id"] or 0, r["kept_text"]) for r in cut) == [(0, "a"), (0, "c"), (3, passage), (4, "b")]
    assert sorted((r["doc_id"] or 0, r["n_tokens"]) for r in language_model.score_texts(joined).collect()) == [(0, 2), (0, 32), (3, 31), (4, 32)]


@pytest.mark.parametrize("job, folds, left_out", [
    (queries.toxicity_scores, 5, 0), (queries.document_languages, 3, 1), (queries.text_log_probabilities, 10, 0)])
def test_held_out_documents_follow_from_their_ids(spark, tiny_tables, job, folds, left_out):
    rows = job(spark, tiny_tables).select("doc_id", "held_out").collect()
    assert len(rows) == spark.read.parquet(f"{tiny_tables}/documents.parquet").count()
    assert all(r["held_out"] == (crc32(str(r["doc_id"]).encode()) % folds == left_out) for r in rows)
