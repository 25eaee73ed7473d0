"""Operators on whole texts, against brute force, on small made-up tables with odd rows."""

import os
import random

import pytest
from pyspark.sql import functions as F

from gradeflow.llm import decontamination, language_id, language_model, license_scan, near_duplicates, packing, substrings, toxicity

SCHEMA = "doc_id long, text string, score double, block long, label int, n long"


def words(n, seed, kinds=400):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(kinds)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, ties, white space of all kinds, a very long text, nulls."""
    base, passage = words(200, 1), words(60, 2)
    edited = base.split()
    edited[50] = "changed"
    out = {3: base, 1: " ".join(edited), 7: base.upper(), 4: None, 5: "", 6: " \t\n ", 8: "one", 9: "One", 10: "é ü one two",
           11: words(50, 3) + "\n\n" + passage + "\t" + words(40, 4), 12: passage + " " + words(30, 5), 13: "x " * 40, 14: "x " * 30, 15: words(60_000, 6), 16: "y" * 3000}
    return out | {100 + i: base + f" tail{i}" for i in range(20)}


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, 0.5, 1, 2, 3) for i, t in texts.items()], SCHEMA).repartition(3).cache()


def cut(text):
    return (text or "").encode().split()


def test_near_duplicates_are_the_components_of_the_exact_links(documents, texts):
    sets = {i: {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if (w := [x.lower() for x in cut(t)]) else set() for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(documents).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in texts}


def test_copies_keep_their_component_when_one_has_no_id(spark):
    rows = [(None, "one two three four five six"), (4, "one two three four five six"), (2, "one two three four five six"), (None, "alone")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found) == [(0, 0), (0, 2), (2, 2), (4, 2)]


@pytest.mark.parametrize("shared", [110, 168])
def test_documents_with_common_boilerplate_are_compared_in_small_pieces(spark, monkeypatch, shared):
    """Made-up documents that share a part, too little to be near-duplicates, and one near copy of each tenth."""
    texts = {i: words(shared, 1, 10_000) + " " + words(200 - shared, 100 + i, 10_000) for i in range(200)}
    texts |= {1000 + i: texts[i] + " more" for i in range(0, 200, 10)}
    pieces, link = [], near_duplicates._link_blocks

    def watched(blocks, *rest):
        pieces.append(blocks.groupBy("cluster", "block").count().agg(F.max("count")).first()[0] or 0)
        return link(blocks, *rest)

    monkeypatch.setattr(near_duplicates, "BLOCK", 32)
    monkeypatch.setattr(near_duplicates, "_link_blocks", watched)
    rows = near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {i: i % 1000 for i in texts}
    assert max(pieces) <= 4 * 32


@pytest.mark.parametrize("keep_layout", [False, True])
def test_repeats_are_what_an_earlier_document_holds(documents, texts, keep_layout):
    first, want = {}, {}
    for i in sorted(texts):
        w = cut(texts[i])
        gone = set()
        for j in range(len(w) - 12):
            if first.setdefault(tuple(w[j:j + 13]), i) < i:
                gone.update(range(j, j + 13))
        want[i] = (len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode())
    rows = substrings.remove_repeats(documents, keep_layout=keep_layout).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], b" ".join(cut(r["kept_text"])).decode()) for r in rows} == want
    if keep_layout:
        assert all(r["kept_text"] == (texts[r["doc_id"]] or "") for r in rows if not r["n_removed"])


def test_packing_keeps_every_token_in_gapless_sequences(spark, documents, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.tokenize_pieces(documents, path, 512).cache()
    ids = {}
    for r in pieces.orderBy("doc_id", "piece").collect():
        assert r["start"] == len(ids.setdefault(r["doc_id"], b"")) // 4
        ids[r["doc_id"]] += bytes(r["ids"])
    plain = Tokenizer.from_file(path)
    for i in (10, 11, 12, 4, 5):
        want = [*plain.encode(texts[i] or "", add_special_tokens=False).ids, 1]
        assert ids[i] == b"".join(x.to_bytes(4, "little") for x in want)
    rows = packing.packed_sequences(pieces, 512).collect()
    assert sum(r["n_tokens"] for r in rows) == sum(len(x) // 4 for x in ids.values())
    assert all(len(r["ids"]) == 4 * r["n_tokens"] <= 2048 for r in rows)
    assert len(rows) <= sum(r["n_tokens"] for r in rows) // 512 + 2


def test_places_fill_sequences_without_overlap():
    counts = {7: 5, 5: 9, 3: 20, 2: 1, 1: 4, 10: 2}
    used = {}
    for length, first, last, sequence, each, place in packing.plan_places(counts, 10):
        for nth in range(last - first + 1):
            used.setdefault(sequence + nth // each, []).append((place + nth % each * length, length))
    assert sum(len(x) for x in used.values()) == sum(counts.values())
    for spans in used.values():
        end = 0
        for at, length in sorted(spans):
            assert at == end
            end += length
        assert end <= 10


def test_leaks_are_found_when_copied_or_edited(spark):
    item = words(40, 9, 10_000)
    edited = item.split()
    edited[5:6], edited[20:22] = ["new", "words"], []
    docs = {1: words(300, 10) + " " + item.upper() + " " + words(20, 11), 2: words(10, 12) + " " + " ".join(edited), 3: words(500, 13), 4: None, 5: "", 6: item}
    benchmark = spark.createDataFrame([(70, item), (71, None), (72, ""), (73, "too short"), (74, item)], "item_id long, text string")
    rows = decontamination.find_leaks(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in rows} == {(d, i) for d in (1, 2, 6) for i in (70, 74)}
    assert {(r["start_word"], r["end_word"], r["score"]) for r in rows if r["doc_id"] == 1} == {(300, 340, 1.0)}


@pytest.mark.parametrize("every", [4, 5, 6])
def test_leaks_are_found_with_an_edit_every_few_words(spark, every):
    """Made-up items; exact copies of them make the intact runs more common than the broken ones."""
    items = {i: words(30, 20 + i, 10_000) for i in range(10)}
    docs = dict(items)
    for i, item in items.items():
        docs[100 + i] = words(50, 40 + i, 10_000) + " " + " ".join("new" if j % every == every - 1 else w for j, w in enumerate(item.split()))
    rows = decontamination.find_leaks(spark.createDataFrame(list(docs.items()), "doc_id long, text string"),
                                      spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in rows} == {(d, i) for i in items for d in (i, 100 + i)}


def test_notices_are_found_with_their_place(spark):
    rows = [(1, "a b Released under the MIT License. c"), (2, "licensed under the Apache License, Version 2.0."), (3, "the license of a car"), (4, None), (5, "")]
    found = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["license"], r["start_word"], r["end_word"]) for r in found} == {(1, "MIT", 2, 7), (2, "Apache-2.0", 0, 7)}


def test_the_best_aligned_license_is_reported_with_its_whole_text(spark):
    full = {name: text for name, text in license_scan.NOTICES if len(text) > 600}
    rows = [("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."), ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
            ("CC-BY-SA-4.0", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."), *full.items()]
    assert {"MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause"} == set(full)
    found = license_scan.find_licenses(spark.createDataFrame([(i, "a b " + text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(i, name) for i, (name, _) in enumerate(rows)]
    assert all((r["start_word"], r["end_word"]) == (2, 2 + len(rows[r["doc_id"]][1].split())) for r in found if r["doc_id"] >= 3)


@pytest.mark.parametrize("text, license", [
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "CC-BY-NC-4.0"),
    ("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", "CC-BY-ND-4.0"),
    ("This work is licensed under a Creative Commons Attribution 3.0 Unported License.", "CC-BY-3.0"),
    ("This work is licensed under a Creative Commons Attribution 2.5 Generic License.", None),
    ("Licensed under the Apache License, Version 1.1.", None),
    ("This work is licensed under the GNU General Public License, version 1.", None),
    ("This work is licensed under the GNU General Public License, version 2", "GPL-2.0"),
    ("This work is licensed under the GNU General Public License, version 3.0;", "GPL-3.0"),
    ("This book is licensed under the GNU Lesser General Public License, version 2.1.", "LGPL-2.1"),
])
def test_names_and_versions_of_licenses_must_match(spark, text, license):
    rows = license_scan.find_licenses(spark.createDataFrame([(1, f"some words {text} and more")], "doc_id long, text string")).collect()
    assert [r["license"] for r in rows] == ([license] if license else [])


def test_base_scores_are_exact_and_the_mixture_predicts_better(spark, documents, texts):
    import collections
    import math

    rows = language_model.score_texts(documents.withColumn("learn", F.col("doc_id") % 2 == 1)).collect()
    tokens = {i: [w.lower() for w in cut(t)] + [None] for i, t in texts.items()}
    counts = collections.Counter(w for i, t in tokens.items() if i % 2 for w in t)
    total = sum(counts.values())
    for r in rows:
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        want = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert r["base_score"] == pytest.approx(want)
    copies = [r for r in rows if r["doc_id"] >= 100 and r["doc_id"] % 2 == 0]
    assert len(rows) == len(texts) and all(r["score"] > r["base_score"] for r in copies)


def test_classifiers_on_held_out_texts(spark):
    """Invented languages and an invented bad word with changing endings."""
    pick = random.Random(5)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "ber"]}
    make = lambda kind, n: ["".join(pick.choices(parts[kind], k=3)) for _ in range(n)]
    rows = []
    for i in range(400):
        kind, bad = ("aa", "bb")[i % 2], i % 3 == 0
        text = make(kind, 30)
        if bad:
            text[7] = text[20] = "zorx" + pick.choice("abcdef")
        rows.append((i, " ".join(text), kind, int(bad)))
    rows += [(900, None, None, None), (901, "", None, None), (902, "12 34", "aa", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    learn = table.where("doc_id % 4 > 0")
    found = {r["doc_id"]: r for r in language_id.identify_languages(table, language_id.fit_languages(learn)).collect()}
    assert all(found[i]["lang_pred"] == kind for i, _, kind, _ in rows[:400])
    assert [found[i]["lang_pred"] for i in (900, 901, 902)] == ["und"] * 3
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), learn.select("doc_id", "toxic"))
    scores = {r["doc_id"]: r["s"] for r in table.select("doc_id", toxicity.toxicity_of(F.col("text"), model).alias("s")).collect()}
    right = [(scores[i] >= 0.5) == bool(bad) for i, _, _, bad in rows[:400] if i % 4 == 0]
    assert sum(right) >= 0.95 * len(right) and all(0 <= s < 0.5 for i, s in scores.items() if i >= 900)


def test_empty_tables_give_empty_results(spark, documents):
    none = documents.where("doc_id < 0")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert substrings.remove_repeats(none).count() == 0
    assert packing.packed_sequences(packing.tokenize_pieces(none, path)).count() == 0
    assert license_scan.find_licenses(none).count() == 0
    assert decontamination.find_leaks(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert language_model.score_texts(none.withColumn("learn", F.lit(True))).count() == 0
    assert language_id.identify_languages(none, language_id.fit_languages(none.withColumn("lang", F.lit("x")))).count() == 0
    assert none.select(toxicity.toxicity_of(F.col("text"), toxicity.fit_toxicity(none, none.withColumn("toxic", F.lit(1))))).count() == 0
