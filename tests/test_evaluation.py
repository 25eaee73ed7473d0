"""Backtests, tuning, importance and resampling, against plain versions on made-up samples."""

from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradeflow.operators.history import known_in, known_revisions, month_number
from gradeflow.operators.metrics import compare_models
from gradeflow.operators.naive_bayes import fit_naive_bayes

SCHEMA = "sample_id long, revision int, lab string, measured_at timestamp_ntz, received_at timestamp_ntz, x array<double>, grade int"


def made_up_samples():
    """Four months of samples from three labs, with late rows, late corrections, replays and unusable rows."""
    random = np.random.default_rng(11)
    rows = []
    for i in range(600):
        measured = datetime(2026, 1, 1) + timedelta(hours=float(random.integers(0, 24 * 118)))
        grade = int(random.integers(3, 8))
        x = (random.gamma(2.0, 1.0, 11) + np.eye(11)[grade] * 3).round(2).tolist()
        lab = [None, "lab-a", " LAB-A", "lab-b"][int(random.integers(0, 4))]
        received = measured + timedelta(days=float(random.choice([0.01, 0.01, 40])))
        rows.append((i, 1, lab, measured, received, x, grade))
        if i % 4 == 0:  # a correction, sometimes known before the first delivery, sometimes unusable
            rows.append((i, 2, lab, measured, received + timedelta(days=float(random.integers(-20, 60))), x if i % 8 else None, grade % 9 + 1))
        if i % 7 == 0:
            rows.append(rows[-1])
    rows.append((900, 1, "lab-b", datetime(2026, 2, 1), datetime(2026, 2, 1), [float("inf"), -3.0] + [1.0] * 9, 4))
    rows.append((901, 1, "lab-b", datetime(2026, 2, 1), datetime(2026, 2, 1), [float("nan")] + [1.0] * 10, 4))
    rows.append((902, 1, "lab-b", datetime(2026, 2, 1), datetime(2026, 2, 1), [1.0] * 10, 4))
    return rows


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(made_up_samples(), SCHEMA).repartition(4).write.parquet(f"{folder}/graded_samples.parquet")
    return folder


def usable(row):
    return row is not None and row[5] is not None and len(row[5]) == 11 and not np.isnan(row[5]).any() and 1 <= row[6] <= 10


def latest(rows):
    out = {}
    for row in rows:
        if row[0] not in out or row[1] > out[row[0]][1]:
            out[row[0]] = row
    return [row for row in out.values() if usable(row)]


def plain_bayes(train):
    """A function that predicts the label of measures, fitted on rows."""
    clean = lambda x: np.where((np.array(x) > 0) & np.isfinite(x), x, 0.0)
    sums, n = defaultdict(lambda: np.zeros(11)), defaultdict(int)
    for row in train:
        sums[row[6] - 1] += clean(row[5])
        n[row[6] - 1] += 1
    labels = sorted(n)
    prior = np.array([np.log((n[c] + 1) / (len(train) + len(labels))) for c in labels])
    weights = np.array([np.log((sums[c] + 1) / (sums[c].sum() + 11)) for c in labels])
    return lambda x: labels[int(np.argmax(prior + weights @ clean(x)))]


def hits(predict, rows):
    return sum(predict(row[5]) == row[6] - 1 for row in rows)


def test_revisions_are_known_from_the_month_after_their_arrival(spark):
    at = lambda month, day=1: datetime(2026, month, day)
    x = [1.0] * 11
    rows = [(1, 1, "a", at(1, 5), at(1, 6), x, 5), (1, 2, "a", at(1, 5), at(3, 1), x, 6), (1, 3, "a", at(1, 5), at(2, 9), None, 7),
            (2, 1, "a", at(1, 5), at(4, 6), x, 5), (2, 2, "a", at(1, 5), at(2, 1), x, 6)]
    known = known_revisions(spark.createDataFrame(rows, SCHEMA))
    january = 2026 * 12
    months = {(i, m): [r["label"] for r in known.where((F.col("sample_id") == i) & known_in(january + m - 1)).collect()] for i in (1, 2) for m in range(1, 7)}
    assert months == {(1, 1): [], (1, 2): [4.0], (1, 3): [], (1, 4): [], (1, 5): [], (1, 6): [],
                      (2, 1): [], (2, 2): [], (2, 3): [5.0], (2, 4): [5.0], (2, 5): [5.0], (2, 6): [5.0]}
    assert spark.range(1).select(month_number(F.lit(datetime(2026, 1, 31)))).first()[0] == january
