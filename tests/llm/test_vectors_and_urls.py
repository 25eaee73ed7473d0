"""Vector duplicates against all pairs, and URL decisions on a small dated list."""

import math
from datetime import datetime

import numpy as np
import pytest

from gradeflow.llm import embedding_duplicates, url_filter
from gradeflow.llm.components import components


@pytest.mark.parametrize("rows_at_a_time", [2048, 40])
def test_vector_links_are_those_of_all_pairs(spark, monkeypatch, rows_at_a_time):
    monkeypatch.setattr(embedding_duplicates, "NEIGHBOURS", rows_at_a_time)
    random = np.random.default_rng(3)
    centres = random.normal(size=(30, 16))
    vectors = [(centres[i % 30] + 0.06 * random.normal(size=16)).astype(np.float32).tolist() for i in range(300)]
    rows = [(i, v, i % 30 % 2) for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[0], 0) for i in range(120)]
    odd = [(2000, None, 0), (2001, [0.0] * 16, 0), (2002, [None] * 16, 0), (2003, [math.nan] * 16, 0), (2004, vectors[0], None), (2005, [math.inf] * 16, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    unit = np.array([v for _, v, _ in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels, ids = np.array([x for _, _, x in rows]), np.array([i for i, _, _ in rows])
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, True)
    group = ids.copy()
    for _ in ids:
        group = np.where(near, group, 1 << 40).min(1)
    want = {int(i): (int(n) - 1, int(g)) for i, n, g in zip(ids, near.sum(1), group, strict=True)} | {i: (0, i) for i, _, _ in odd}
    got = embedding_duplicates.near_duplicate_vectors(table).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == want
    assert embedding_duplicates.near_duplicate_vectors(table.where("vec_id < 0")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, x) for x in range(101, 130)] + [(7, 7), (None, 3), (2, 1)]
    got = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)}


def test_urls_are_judged_by_the_list_of_their_day(spark):
    day = lambda n: datetime(2026, 1, n)
    entries = [("domain", "Bad.example", True, day(5)), ("domain", "bad.example", False, day(10)), ("domain", "bad.example", True, day(20)),
               ("page", "ok.example/spam", True, day(3)), ("domain", "tie.example", True, day(4)), ("domain", "tie.example", False, day(4)), (None, "x", True, day(1))]
    urls = [("http://www.BAD.example:80/x?q=1", 4, False), ("http://bad.example", 5, True), ("//u@a.b.bad.example./", 9, True), ("http://bad.example/", 10, False),
            ("http://bad.example/", 25, True), ("http://notbad.example/", 25, False), ("https://ok.example/spam/?a#b", 3, True), ("https://ok.example/spam/more", 9, False),
            ("http://tie.example/", 9, False), (None, 9, False), ("no address", 9, False), ("http://bad.example", 5, True)]
    captures = spark.createDataFrame([(i, u, day(n)) for i, (u, n, _) in enumerate(urls)] + [(99, "http://bad.example", None)], "page_id long, url string, fetched_at timestamp")
    got = url_filter.filter_urls(captures, spark.createDataFrame(entries, "kind string, value string, listed boolean, changed_at timestamp")).collect()
    assert {r["page_id"]: r["blocked"] for r in got} == {i: b for i, (_, _, b) in enumerate(urls)} | {99: False}
