"""Drawing by likeness, token stores and whitening, against plain versions on small made-up tables."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gradeflow.llm import target_sampling, token_files, tokens, whitening
from gradeflow.llm.tables import numbered

ODD_TEXTS = [None, "", " \n\t", "it's  here \n\n now ", "x" * 300, "É ñandú 中文 x² <|endoftext|>", "A-b_c 12,5%\r\n", "one two " * 4000]


@pytest.fixture(scope="module")
def documents(spark):
    """Texts of 5 to 80 words with many ties, odd texts, a repeated row, rows without an id, clashing names."""
    random = np.random.default_rng(5)
    texts = [" ".join(f"w{k}" for k in random.integers(0, 60, random.integers(5, 80))) for _ in range(300)]
    rows = list(enumerate(texts)) + [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(7, texts[7]), (None, texts[3]), (None, None)]
    return spark.createDataFrame([(i, t, 1, 0.5, 2, 3) for i, t in rows], "doc_id long, text string, shard int, score double, weight int, place int").repartition(5).cache()


def plain_draw(rows, target, longest, percent, least):
    """The same draw by sorting all scores."""
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def cut(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(fold))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    found = [(i, *cut(t)) for i, t in rows]
    s, t = Counter(b for *_, bs in found for b in bs), Counter(b for text in target for b in cut(text)[1])
    all_s, all_t = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    out = []
    for i, words, buckets in found:
        gain = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in buckets]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        out.append([words, i, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))])
    drawn = sorted((r for r in out if r[0] >= least), key=lambda r: (-r[4], math.inf if r[1] is None else r[1]))
    ranks = {id(r): k + 1 for k, r in enumerate(drawn[:percent * len(drawn) // 100])}
    return sorted((str(r[1:]), ranks.get(id(r), 0)) for r in out)


@pytest.mark.parametrize("longest, percent, least", [(1, 10, 20), (3, 57, 20), (1, 100, 0)])
def test_draw_equals_sorting_all_scores(spark, documents, longest, percent, least):
    target = ["w1 w2 w3 w4", "W5 w6", None, "12,5%"]
    got = target_sampling.draw_like_target(documents, spark.createDataFrame([(t,) for t in target], "text string"), percent, least, longest)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    rows = [(r["doc_id"], r["text"]) for r in documents.collect()]
    assert sorted((str(list(r[:4])), r["rank"] or 0) for r in got.collect()) == plain_draw(rows, target, longest, percent, least)


def test_draw_from_few_or_no_documents(spark, documents):
    nothing = documents.where("doc_id < 0")
    assert target_sampling.draw_like_target(nothing, nothing).count() == 0
    few = target_sampling.draw_like_target(documents.where("doc_id < 5"), nothing).collect()
    assert len(few) == 5 and all(r["rank"] is None for r in few)


@pytest.mark.parametrize("count", [1, 50, 999, 1000])
def test_cut_widens_its_bracket_until_it_holds_the_cut(spark, count):
    """Scores of which most are equal, so that a narrow bracket misses."""
    scores = [5] * 900 + list(range(10, 110))
    table = spark.createDataFrame([(i, s) for i, s in enumerate(scores)], "doc_id long, score long")
    assert target_sampling.cut_score(table, count, 1000, width=0.0001) == sorted(scores, reverse=True)[count - 1]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("portion", [1 << 20, 40])
def test_encoder_gives_the_librarys_ids(monkeypatch, documents, file, portion):
    monkeypatch.setattr(tokens, "_PORTION", portion)
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    texts = [r["text"] or "" for r in documents.select("text").collect()] + ["don't 'll ' s", "tab\tthen  two \x1c sep", "İ ﬁ “quoted” – dash…"]
    want = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    with open(path, encoding="utf-8") as content:
        got = tokens.text_encoder(content.read())(texts)
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [w.ids for w in want]


def test_token_store_gives_back_every_id_in_place(spark, documents, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_BYTES", 2000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(documents, f"{scratch}/store", path)
    library = Tokenizer.from_file(path)
    want = Counter((r["doc_id"], tuple(library.encode(r["text"] or "", add_special_tokens=False).ids + [0])) for r in documents.collect())
    rows = token_files.read_token_files(spark, f"{scratch}/store").orderBy("start").collect()
    ids = [tuple(np.frombuffer(r["ids"], "<u4").tolist()) for r in rows]
    assert Counter(zip((r["doc_id"] for r in rows), ids, strict=True)) == want
    assert [r["start"] for r in rows] == [0, *np.cumsum([len(i) for i in ids])[:-1].tolist()]
    assert [r["n_tokens"] for r in rows] == [len(i) for i in ids]
    order = [-1 if r["doc_id"] is None else r["doc_id"] for r in rows]
    assert order == sorted(order)
    some = token_files.read_token_files(spark, f"{scratch}/store", [7, 1000, 4321]).collect()
    assert sorted(r["doc_id"] for r in some) == [7, 7, 1000]
    assert {(r["doc_id"], r["start"]) for r in some} <= {(r["doc_id"], r["start"]) for r in rows}
    assert spark.read.parquet(f"{scratch}/store/dictionary").first()["dictionary"]


def test_token_store_of_an_empty_table(spark, documents, scratch):
    token_files.write_token_files(documents.where("doc_id < 0"), f"{scratch}/store", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert token_files.read_token_files(spark, f"{scratch}/store").count() == 0


def test_numbers_follow_the_order_without_gaps(spark):
    rows = spark.range(1000).withColumn("k", F.xxhash64("id")).repartitionByRange(7, "k").sortWithinPartitions("k")
    got = numbered(rows, "at").orderBy("k").select("at").collect()
    assert [r["at"] for r in got] == list(range(1000))


@pytest.mark.parametrize("block", [1024, 5])
def test_whitened_vectors_equal_those_of_a_local_solution(spark, monkeypatch, block):
    monkeypatch.setattr(whitening, "BLOCK", block)
    random = np.random.default_rng(2)
    vectors = (random.normal(size=(200, 12)) @ random.normal(size=(12, 12))).round(3)
    odd = [(900, None), (901, [math.nan] * 12), (902, [math.inf] + [0.0] * 11), (903, [None] + [0.0] * 11), (904, [1.0] * 3), (905, []), (906, [1e300] * 12)]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(i, v, "x") for i, v in odd] + [(5, vectors[5].tolist(), "x"), (None, vectors[0].tolist(), "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, row string")
    got = whitening.whiten(table.select("row", "vec_id", whitening.whole_steps(F.col("embedding")).alias("x")), components=9).collect()

    x = np.floor(64 * np.vstack([vectors, vectors[5], vectors[0]])).astype(int) + 1_000_000
    n, total = len(x), x.sum(0)
    centred = x - total / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    want = (centred @ directions[:, ::-1] / np.sqrt(values[::-1]))[:, :9]
    deviation = ((n * x - total) ** 2).sum(1)
    assert len(got) == 9 * n and {r["n"] for r in got} == {n}
    assert max(r["identity_error"] for r in got) < 1e-9
    signs = {r["component"]: np.sign(r["whitened"] * want[0, r["component"] - 1]) for r in got if r["vec_id"] == 0}
    for r in got:
        i, k = (r["vec_id"] if r["vec_id"] is not None else n - 1), r["component"] - 1
        assert r["deviation"] == deviation[i]
        assert r["whitened"] == pytest.approx(signs[k + 1] * want[i, k], abs=1e-9)
        assert r["explained"] == pytest.approx(values[::-1][k] / values.sum())


def test_directions_without_variance_are_not_scaled(spark):
    flat = spark.createDataFrame([(i, [i, 7, 2 * i]) for i in range(20)], "vec_id long, x array<long>")
    got = whitening.whiten(flat).where("vec_id = 3").orderBy("component").collect()
    assert [r["whitened"] is None for r in got] == [False, True, True] and got[0]["explained"] == pytest.approx(1)
    equal = whitening.whiten(spark.createDataFrame([(1, [4, 4]), (2, [4, 4])], "vec_id long, x array<long>")).collect()
    assert [(r["deviation"], r["whitened"], r["explained"]) for r in equal] == [(0, None, None)] * 4
    assert whitening.whiten(flat.where("vec_id < 0")).count() == 0
