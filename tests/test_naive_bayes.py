"""Naive Bayes: the hand-checked case, a brute-force comparison, persistence."""

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradeflow.operators.naive_bayes import NaiveBayesModel, fit_naive_bayes

SCHEMA = "label double, features array<double>"


def test_hand_case_with_label_gaps(spark):
    train = spark.createDataFrame([(2.0, [3.0, 1.0]), (2.0, [2.0, 0.0]), (5.0, [0.0, 4.0])], SCHEMA)
    model = fit_naive_bayes(train, width=2)
    assert model.labels == (2.0, 5.0)
    assert [math.exp(p) for p in model.log_prior] == pytest.approx([3 / 5, 2 / 5])
    assert [math.exp(v) for v in model.log_likelihood[0]] == pytest.approx([3 / 4, 1 / 4])
    assert [math.exp(v) for v in model.log_likelihood[1]] == pytest.approx([1 / 6, 5 / 6])
    test = spark.createDataFrame([(0.0, [1.0, 0.0]), (0.0, [0.0, 1.0]), (0.0, [0.0, 0.0])], SCHEMA)
    preds = [r["prediction"] for r in model.transform(test).collect()]
    assert preds == [2.0, 5.0, 2.0]


def brute_force(train_x, train_y, test_x):
    labels = sorted(set(train_y))
    xc = np.where(train_x < 0, 0.0, train_x)
    total, d = len(train_y), train_x.shape[1]
    best = []
    params = {}
    for c in labels:
        rows = xc[np.array(train_y) == c]
        s = rows.sum(axis=0)
        params[c] = (math.log((len(rows) + 1) / (total + len(labels))), np.log((s + 1) / (s.sum() + d)))
    for x in np.where(test_x < 0, 0.0, test_x):
        scores = [(params[c][0] + float(params[c][1] @ x), -c) for c in labels]
        best.append(-max(scores)[1])
    return best


def test_matches_brute_force_with_negatives(spark):
    rng = np.random.default_rng(7)
    train_x = rng.normal(1.0, 2.0, size=(300, 11))
    train_y = [float(v) for v in rng.choice([1, 3, 4, 8], 300)]
    test_x = rng.normal(1.0, 2.0, size=(120, 11))
    train = spark.createDataFrame(list(zip(train_y, train_x.tolist())), SCHEMA)
    test = spark.createDataFrame([(0.0, row) for row in test_x.tolist()], SCHEMA)
    model = fit_naive_bayes(train)
    assert model.counts == tuple(int(sum(1 for y in train_y if y == c)) for c in (1, 3, 4, 8))
    got = [r["prediction"] for r in model.transform(test).collect()]
    assert got == brute_force(train_x, train_y, test_x)
    assert set(got) <= {1.0, 3.0, 4.0, 8.0}


def test_ties_go_to_the_smaller_label(spark):
    model = NaiveBayesModel(
        labels=(3.0, 7.0), counts=(1, 1), log_prior=(-1.0, -1.0),
        log_likelihood=((-1.0, -2.0), (-1.0, -2.0)), num_features=2,
    )
    test = spark.createDataFrame([(0.0, [1.0, 1.0]), (0.0, [0.0, 0.0])], SCHEMA)
    assert [r["prediction"] for r in model.transform(test).collect()] == [3.0, 3.0]


def test_save_and_load_round_trip(spark, scratch):
    train = spark.createDataFrame([(2.0, [3.0, 1.0]), (2.0, [2.0, 0.0]), (5.0, [0.0, 4.0])], SCHEMA)
    model = fit_naive_bayes(train, width=2)
    path = f"{scratch}/nbModel"
    model.save(spark, path)
    model.save(spark, path)  # a second save replaces the first
    assert NaiveBayesModel.load(spark, path) == model
    params = {r["label"]: r for r in model.params(spark).collect()}
    assert params[5.0]["n"] == 1 and len(params[2.0]["log_likelihood"]) == 2


def test_wrong_length_arrays_do_not_fail(spark):
    train = spark.createDataFrame([(2.0, [3.0, 1.0]), (5.0, [0.0, 4.0])], SCHEMA)
    model = fit_naive_bayes(train, width=2)
    odd = spark.createDataFrame([(0.0, [1.0]), (0.0, [1.0, 2.0, 3.0]), (0.0, [])], SCHEMA)
    assert len(model.transform(odd).collect()) == 3


def test_scoring_code_compiles(spark, capfd):
    """Ten labels and eleven measures still fit into one compiled method."""
    rng = np.random.default_rng(3)
    rows = [(float(i % 10), rng.normal(2.0, 2.0, 11).tolist()) for i in range(200)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(2)
    scored = fit_naive_bayes(table).transform(table)
    hits = scored.groupBy("label").agg(F.count_if(F.col("prediction") == F.col("label")).alias("hits"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the code is only shown for a settled plan
    try:
        hits.explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(-?\d+)", capfd.readouterr().out)]
    assert sizes and all(0 < n < 1 << 16 for n in sizes)
