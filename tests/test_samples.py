"""Typed samples: latest revision, usable examples, clamping, feature statistics."""

import math
from datetime import datetime

import numpy as np
import pytest

from gradeflow.operators import samples as smp

SCHEMA = (
    "sample_id bigint, revision int, lab string, measured_at timestamp_ntz, "
    "received_at timestamp_ntz, x array<double>, grade int"
)
T0 = datetime(2026, 1, 1)


def x11(v=1.0):
    return [float(v)] * 11


def test_latest_revision_wins_regardless_of_arrival(spark):
    rows = [
        (1, 2, "a", T0, datetime(2026, 1, 3), x11(2), 6),
        (1, 1, "a", T0, datetime(2026, 1, 5), x11(1), 5),  # arrives later, lower revision
        (1, 2, "a", T0, datetime(2026, 1, 3), x11(2), 6),  # exact replay
        (2, 1, None, T0, T0, None, None),
        (3, 3, " LAB", T0, T0, x11(3), 7),
        (3, 1, "lab", T0, T0, x11(1), 1),
    ]
    out = {r["sample_id"]: r for r in smp.latest_samples(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(out) == 3
    assert (out[1]["revision"], out[1]["grade"]) == (2, 6)
    assert out[2]["x"] is None and out[2]["grade"] is None
    assert (out[3]["revision"], out[3]["lab"]) == (3, " LAB")


def test_merge_never_lowers_a_revision(spark):
    current = spark.createDataFrame([(1, 3, "a", T0, T0, x11(3), 7)], SCHEMA)
    updates = spark.createDataFrame([(1, 2, "a", T0, T0, x11(2), 6), (2, 1, "b", T0, T0, x11(), 5)], SCHEMA)
    out = {r["sample_id"]: r["revision"] for r in smp.merge_latest(current, updates).collect()}
    assert out == {1: 3, 2: 1}


def test_usable_examples_and_split(spark):
    bad_x = [1.0] * 10 + [math.nan]
    rows = [
        (5, 1, "a", T0, T0, x11(), 1),     # holdout, label 0
        (6, 1, "a", T0, T0, x11(), 10),    # train, label 9
        (7, 1, "a", T0, T0, x11(), 0),     # grade out of range
        (8, 1, "a", T0, T0, x11(), 11),
        (9, 1, "a", T0, T0, [1.0] * 10, 5),  # short
        (10, 1, "a", T0, T0, bad_x, 5),    # NaN
        (11, 1, "a", T0, T0, [1.0] * 10 + [None], 5),
        (12, 1, "a", T0, T0, None, 5),
        (13, 1, "a", T0, T0, [-1.0] * 11, 3),  # negatives stay
    ]
    out = {r["sample_id"]: r for r in smp.labeled_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sorted(out) == [5, 6, 13]
    assert (out[5]["label"], out[5]["split"]) == (0.0, "holdout")
    assert (out[6]["label"], out[6]["split"]) == (9.0, "train")
    assert out[13]["features"] == [-1.0] * 11


def test_clamp_laws(spark):
    rows = [(1, [-2.0, 0.0, -0.0, 3.5, None, math.nan]), (2, None), (3, [])]
    df = spark.createDataFrame(rows, "sample_id bigint, x array<double>")
    once = smp.clamp_negative_features(df)
    twice = smp.clamp_negative_features(once)
    got = {r["sample_id"]: r["x"] for r in once.collect()}
    assert got[1][:4] == [0.0, 0.0, -0.0, 3.5] and got[1][4] is None and math.isnan(got[1][5])
    assert math.copysign(1, got[1][2]) == -1
    assert got[2] is None and got[3] == []
    again = {r["sample_id"]: r["x"] for r in twice.collect()}
    assert str(again) == str(got)


def _examples(spark, n=200, seed=3):
    rng = np.random.default_rng(seed)
    feats = rng.normal(size=(n, 11)) * 3
    labels = rng.integers(0, 10, n)
    rows = [(i, float(labels[i]), feats[i].tolist(), "train" if i % 5 else "holdout") for i in range(n)]
    return spark.createDataFrame(rows, "sample_id bigint, label double, features array<double>, split string"), feats


def test_feature_summary_matches_numpy(spark):
    df, feats = _examples(spark)
    out = {r["feature"]: r for r in smp.feature_summary(df).collect()}
    for j in range(11):
        col = feats[:, j]
        r = out[j]
        assert r["n"] == len(col) and r["negatives"] == int((col < 0).sum())
        assert r["min"] == col.min() and r["max"] == col.max()
        assert r["mean"] == pytest.approx(col.mean(), rel=1e-12)
        assert r["stddev"] == pytest.approx(col.std(ddof=1), rel=1e-12)


def test_feature_summary_single_row_has_null_stddev(spark):
    df, _ = _examples(spark, n=1)
    assert all(r["stddev"] is None for r in smp.feature_summary(df).collect())


def test_feature_quantiles_rank_error(spark):
    df, feats = _examples(spark, n=1000)
    n = len(feats)
    for r in smp.feature_quantiles(df).collect():
        col = np.sort(feats[:, r["feature"]])
        for p, value in zip(smp.DECILES, r["deciles"]):
            exact_rank = math.ceil(p * n)
            ranks = np.nonzero(col == value)[0] + 1
            assert ranks.size and min(abs(ranks - exact_rank)) <= 0.01 * n


def test_label_distribution_has_every_label(spark):
    rows = [(1, 2.0, x11(), "train"), (2, 2.0, x11(), "train"), (3, 4.0, x11(), "train")]
    df = spark.createDataFrame(rows, "sample_id bigint, label double, features array<double>, split string")
    out = {(r["split"], r["label"]): r for r in smp.label_distribution(df).collect()}
    assert len(out) == 20
    assert out[("train", 2.0)]["n"] == 2 and out[("train", 2.0)]["share"] == pytest.approx(2 / 3)
    assert out[("train", 0.0)]["n"] == 0 and out[("train", 0.0)]["share"] == 0.0
    assert out[("holdout", 2.0)]["n"] == 0 and out[("holdout", 2.0)]["share"] is None
