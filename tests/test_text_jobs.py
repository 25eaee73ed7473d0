"""Trainer, scorer and request runner on the smallest landing tables."""

import os

import pytest

from gradeflow.operators.store import FOLDERS
from gradeflow.plans import text_jobs as tx


def test_train_then_score_the_validation_file_gives_the_same_row(spark, tiny_tables, scratch):
    argv = tx.first_successful_train(spark, tiny_tables)
    assert argv is not None
    report = {r["model"]: r for r in tx.train_and_validate(spark, tiny_tables, argv, scratch).collect()}
    assert set(report) == set(FOLDERS)
    assert len({r["n"] for r in report.values()}) == 1
    assert all(0 <= r["correct"] <= r["n"] for r in report.values())
    root = tx.resolve_store_root(argv[2], scratch)
    assert sorted(os.listdir(root)) == sorted(FOLDERS.values())
    for model_type, kind in ((0, "logistic_regression"), (1, "naive_bayes"), (2, "decision_tree"),
                             (3, "random_forest"), (-1, "random_forest")):
        row = tx.score_saved_model(spark, tiny_tables, [str(model_type), argv[2], argv[1]], scratch).first()
        assert row["model"] == kind
        assert (row["n"], row["correct"]) == (report[kind]["n"], report[kind]["correct"])
    nb = tx.naive_bayes_text_accuracy(spark, tiny_tables, argv[0], argv[1]).first()
    assert (nb["n"], nb["correct"]) == (report["naive_bayes"]["n"], report["naive_bayes"]["correct"])


def test_bad_arguments_fail(spark, tiny_tables, scratch):
    with pytest.raises(tx.UsageError):
        tx.train_and_validate(spark, tiny_tables, ["a", "b"], scratch)
    with pytest.raises(tx.JobFailed):
        tx.train_and_validate(spark, tiny_tables, ["landing/none/", "landing/", "s"], scratch)
    for bad_type in (" 2", "two", "1.0", ""):
        with pytest.raises(tx.JobFailed):
            tx.score_saved_model(spark, tiny_tables, [bad_type, "s", "landing/"], scratch)
    with pytest.raises(tx.JobFailed):
        tx.score_saved_model(spark, tiny_tables, ["1", "never-written", "landing/"], scratch)
