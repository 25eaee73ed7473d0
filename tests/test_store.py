"""Model store: round trips, replacing only model folders, type numbers."""

import math
import os

from pyspark.sql import functions as F

from gradeflow.operators import classifiers as clf
from gradeflow.operators.naive_bayes import fit_naive_bayes
from gradeflow.operators.store import (
    DECISION_TREE,
    LOGISTIC_REGRESSION,
    NAIVE_BAYES,
    RANDOM_FOREST,
    copy_model,
    describe_model_store,
    kind_for_type,
    model_path,
    replace_model_store,
)
from gradeflow.plans.modeling import (
    ModelSet,
    fit_model_set,
    load_for_prediction,
    predict_kind,
    score_with,
)
from gradeflow.plans.text_jobs import REPORT_SCHEMA, promote_best_model
from tests.test_classifiers import conflicting


def test_kind_for_type():
    assert [kind_for_type(t) for t in (0, 1, 2, 3, 7, -1)] == [
        LOGISTIC_REGRESSION, NAIVE_BAYES, DECISION_TREE, RANDOM_FOREST, RANDOM_FOREST, RANDOM_FOREST,
    ]


def test_replace_store_keeps_other_files_and_round_trips(spark, scratch):
    data = conflicting(spark, 400)
    train, test = data.where("sample_id < 300"), data.where("sample_id >= 300")
    models = {
        LOGISTIC_REGRESSION: clf.fit_logistic_regression(train),
        NAIVE_BAYES: fit_naive_bayes(train, width=3),
        DECISION_TREE: clf.fit_decision_tree(train),
        RANDOM_FOREST: clf.fit_random_forest(train, num_trees=5),
    }
    root = f"{scratch}/store"
    os.makedirs(f"{root}/notes")
    with open(f"{root}/notes/keep.txt", "w") as fh:
        fh.write("unrelated")
    first = replace_model_store(spark, models, root).collect()
    second = replace_model_store(spark, models, root).collect()
    assert first == second and all(r["loadable"] for r in second)
    assert sorted(os.listdir(root)) == ["dtModel", "lrModel", "nbModel", "notes", "rndfModel"]
    assert open(f"{root}/notes/keep.txt").read() == "unrelated"

    model_set = ModelSet(dict(models), width=3)
    before = score_with(spark, model_set, test).collect()
    for kind in models:
        loaded = load_for_prediction(spark, kind, root)
        after = predict_kind(spark, kind, loaded, test, "after").collect()
        got = {r["sample_id"]: r["after"] for r in after}
        want = {r["sample_id"]: r[f"prediction_{kind}"] for r in before}
        assert got == want, kind

    described = {r["folder"]: r for r in describe_model_store(spark, root).collect()}
    assert described["lrModel"]["num_classes"] == 10 and described["lrModel"]["num_features"] == 3
    assert described["nbModel"]["num_classes"] == 4 and described["nbModel"]["num_trees"] is None
    assert described["dtModel"]["num_trees"] == 1 and described["dtModel"]["max_depth"] <= 30
    assert described["rndfModel"]["num_trees"] == 5


def test_promoted_model_replaces_the_served_one_and_predicts_as_the_stored_one(spark, scratch):
    data = conflicting(spark, 300)
    old = fit_model_set(data.where("sample_id < 50"), width=3, num_trees=2)
    new = fit_model_set(data, width=3, num_trees=3)
    old.write_store(spark, f"{scratch}/serving")
    new.write_store(spark, f"{scratch}/store")
    with open(f"{scratch}/serving/nbModel/left-over.txt", "w") as fh:
        fh.write("a file of an earlier model")
    for kind in new.models:
        report = spark.createDataFrame(
            [(k, 10, 9 if k == kind else 5, 0.9 if k == kind else 0.5) for k in new.models], REPORT_SCHEMA)
        row = promote_best_model(spark, report, f"{scratch}/store", f"{scratch}/serving").first()
        assert (row["model"], row["accuracy"], row["target"]) == (kind, 0.9, model_path(f"{scratch}/serving", kind))
        got = [
            predict_kind(spark, kind, model, data, "p").select("sample_id", "p").orderBy("sample_id").collect()
            for model in (load_for_prediction(spark, kind, f"{scratch}/{root}") for root in ("store", "serving"))
        ]
        assert got[0] == got[1], kind
    assert not os.path.exists(f"{scratch}/serving/nbModel/left-over.txt")
    served = {r["folder"]: r["num_trees"] for r in describe_model_store(spark, f"{scratch}/serving").collect()}
    assert served["rndfModel"] == 3


def test_non_finite_training_rows_do_not_stop_the_fit(spark):
    # Made-up rows: a NaN and an infinite measure among ordinary ones.
    rows = [(float(i % 3), [float(i % 5), float(i % 7)]) for i in range(60)]
    rows += [(1.0, [math.nan, 1.0]), (2.0, [math.inf, 2.0])]
    train = spark.createDataFrame(rows, "label double, features array<double>")
    model_set = fit_model_set(train, width=2, num_trees=3)
    assert set(model_set.models) == {LOGISTIC_REGRESSION, NAIVE_BAYES, DECISION_TREE, RANDOM_FOREST}
    assert sum(model_set[NAIVE_BAYES].counts) == 62


def test_the_fitted_forest_predicts_from_memory(spark, scratch):
    """A fault in the stored files shows as a difference from the fitted forest."""
    data = conflicting(spark, 300)
    fitted = fit_model_set(data, width=3, kinds=(RANDOM_FOREST,), num_trees=5)
    fitted.write_store(spark, f"{scratch}/store")
    copy_model(spark, RANDOM_FOREST, f"{scratch}/store/rndfModel", f"{scratch}/altered/rndfModel")
    nodes = spark.read.parquet(f"{scratch}/store/rndfModel/data")
    nodes.withColumn("nodeData", F.col("nodeData").withField("prediction", F.lit(9.0))).write.mode("overwrite").parquet(f"{scratch}/altered/rndfModel/data")

    def differences(root):
        loaded = load_for_prediction(spark, RANDOM_FOREST, f"{scratch}/{root}")
        both = predict_kind(spark, RANDOM_FOREST, loaded, score_with(spark, fitted, data), "after")
        return both.where(F.col("after") != F.col("prediction_random_forest")).count()

    assert (differences("store"), differences("altered")) == (0, 300)
