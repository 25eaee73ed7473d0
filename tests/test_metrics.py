"""Metrics: accuracy is plain accuracy, per-class figures, comparisons."""

import numpy as np
import pytest

from gradeflow.operators import metrics

SCORED = "label double, prediction double"
HAND = [(4.0, 4.0)] * 3 + [(4.0, 5.0), (5.0, 5.0), (5.0, 4.0), (6.0, 5.0), (6.0, 7.0)]


def test_accuracy_is_not_weighted_f1(spark):
    row = metrics.accuracy(spark.createDataFrame(HAND, SCORED)).first()
    assert (row["n"], row["correct"], row["accuracy"]) == (8, 4, 0.5)
    summary = metrics.multiclass_summary(spark.createDataFrame(HAND, SCORED)).first()
    assert summary["accuracy"] == 0.5 and summary["weighted_recall"] == pytest.approx(0.5)
    assert summary["weighted_f1"] == pytest.approx(0.475)


def test_empty_input(spark):
    empty = spark.createDataFrame([], SCORED)
    row = metrics.accuracy(empty).first()
    assert (row["n"], row["correct"], row["accuracy"]) == (0, 0, None)
    assert metrics.confusion_counts(empty).count() == 0


def test_per_class_metrics_brute_force(spark):
    rng = np.random.default_rng(11)
    labels = rng.integers(0, 6, 400).astype(float)
    preds = np.where(rng.random(400) < 0.6, labels, rng.integers(0, 8, 400)).astype(float)
    df = spark.createDataFrame(list(zip(labels.tolist(), preds.tolist())), SCORED)
    out = {r["label"]: r for r in metrics.per_class_metrics(df).collect()}
    assert set(out) == set(labels) | set(preds)
    for c, r in out.items():
        tp = int(((labels == c) & (preds == c)).sum())
        support, predicted = int((labels == c).sum()), int((preds == c).sum())
        p = tp / predicted if predicted else 0.0
        rc = tp / support if support else 0.0
        assert (r["support"], r["predicted"], r["true_positive"]) == (support, predicted, tp)
        assert r["precision"] == pytest.approx(p) and r["recall"] == pytest.approx(rc)
        assert r["f1"] == pytest.approx(2 * p * rc / (p + rc) if p + rc else 0.0)
    conf = metrics.confusion_counts(df).collect()
    assert sum(r["n"] for r in conf) == 400


def test_compare_select_and_agree(spark):
    rows = [(1.0, 1.0, 1.0, 2.0), (2.0, 2.0, 1.0, 2.0), (3.0, 1.0, 3.0, 3.0), (4.0, 4.0, 4.0, 1.0)]
    df = spark.createDataFrame(rows, "label double, a double, b double, c double")
    cols = {"m_b": "b", "m_a": "a", "m_c": "c"}
    report = {r["model"]: r for r in metrics.compare_models(df, cols).collect()}
    assert {m: r["correct"] for m, r in report.items()} == {"m_a": 3, "m_b": 3, "m_c": 2}
    best = metrics.select_best_model(metrics.compare_models(df, cols)).collect()
    assert [r["model"] for r in best] == ["m_a"]
    pairs = {(r["model_a"], r["model_b"]): r for r in metrics.model_agreement(df, cols).collect()}
    assert list(pairs) == [("m_a", "m_b"), ("m_a", "m_c"), ("m_b", "m_c")]
    assert (pairs[("m_a", "m_b")]["agree"], pairs[("m_a", "m_b")]["both_right"]) == (2, 2)
    assert all(r["both_right"] <= r["agree"] <= r["n"] for r in pairs.values())


def test_null_accuracy_loses(spark):
    report = spark.createDataFrame(
        [("a", 0, 0, None), ("b", 5, 1, 0.2)], "model string, n bigint, correct bigint, accuracy double"
    )
    assert metrics.select_best_model(report).first()["model"] == "b"
