"""Forests kept as a table: all rows count, votes are those of the trees, and stores hold them."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradeflow.operators import classifiers as clf
from gradeflow.operators import deep_forest
from gradeflow.operators.deep_forest import DeepForest
from gradeflow.operators.store import DECISION_TREE, RANDOM_FOREST, copy_model, describe_model_store
from gradeflow.plans.modeling import fit_model_set, held_set, load_for_prediction, predict_kind, score_with
from tests.test_deep_trees import samples


@pytest.fixture(autouse=True)
def small_parts(monkeypatch):
    monkeypatch.setattr(clf, "WHOLE_FOREST_ROWS", 0)
    monkeypatch.setattr(deep_forest, "BLOCK_ROWS", 400)
    monkeypatch.setattr(deep_forest, "SLICE_ROWS", 150)
    monkeypatch.setattr(deep_forest, "TREES_AT_ONCE", 4)


def hits(scored, column):
    return scored.where(F.col(column) == F.col("label")).count()


@pytest.mark.parametrize("branch_rows", [1_000_000, 200])
def test_forest_learns_as_well_as_one_grown_whole(spark, monkeypatch, branch_rows):
    rows, unseen = samples(spark), samples(spark, 600, 4)
    monkeypatch.setattr(deep_forest, "BRANCH_ROWS", branch_rows)
    forest = clf.fit_random_forest(rows, num_trees=30)
    monkeypatch.setattr(clf, "WHOLE_FOREST_ROWS", 10_000)
    whole = clf.fit_random_forest(rows.coalesce(1), num_trees=30)
    trees = clf.forest_trees(spark, forest).collect()
    assert sorted(r["tree_id"] for r in trees) == list(range(30))
    assert all(r["nodes"] == 2 * r["leaves"] - 1 and 0 < r["depth"] <= 30 for r in trees)
    assert abs(sum(r["nodes"] for r in trees) - whole.totalNumNodes) <= 0.1 * whole.totalNumNodes
    scored = clf.predict_by_vote(whole, clf.predict_ml(forest, clf.predict_by_vote(forest, unseen), "soft"), "whole").persist()
    assert scored.count() == 600
    assert abs(hits(scored, "prediction") - hits(scored, "whole")) <= 36
    assert scored.where("soft = prediction").count() >= 540


def test_every_row_is_learned(spark, monkeypatch):
    # Each label has its own value, so a forest that left rows out would miss some.
    rows = spark.range(5000).select((F.col("id") % 10).cast("double").alias("label"), F.array((F.col("id") % 10).cast("double")).alias("features"))
    forest = fit_model_set(rows, width=1, kinds=(RANDOM_FOREST,), num_trees=5)[RANDOM_FOREST]
    cells = [(np.frombuffer(r["weight"]).sum()) for r in forest.table.where("branch >= 0").collect()]
    assert all(abs(total - 5000) < 400 for total in cells)
    assert hits(clf.predict_by_vote(forest, rows), "prediction") == 5000


def test_stored_forest_predicts_as_before_and_replaces_other_kinds(spark, monkeypatch, scratch):
    rows = samples(spark, 500)
    fitted = fit_model_set(rows, width=4, kinds=(RANDOM_FOREST,), num_trees=6)
    monkeypatch.setattr(clf, "WHOLE_FOREST_ROWS", 1000)
    fit_model_set(rows, width=4, kinds=(RANDOM_FOREST,), num_trees=2).write_store(spark, f"{scratch}/store")
    for _ in range(2):
        fitted.write_store(spark, f"{scratch}/store")
    copy_model(spark, RANDOM_FOREST, f"{scratch}/store/rndfModel", f"{scratch}/serving/rndfModel")
    for root in ("store", "serving"):
        loaded = load_for_prediction(spark, RANDOM_FOREST, f"{scratch}/{root}")
        assert isinstance(loaded, DeepForest)
        both = predict_kind(spark, RANDOM_FOREST, loaded, score_with(spark, fitted, rows), "after")
        assert both.where("after = prediction_random_forest").count() == 500
        described = describe_model_store(spark, f"{scratch}/{root}").first()
        assert (described["num_features"], described["num_classes"], described["num_trees"]) == (4, 10, 6)


def test_tree_kept_as_a_table_equals_the_one_that_is_grown_whole(spark, monkeypatch, scratch):
    rows = samples(spark)
    whole = clf.fit_decision_tree(rows)
    monkeypatch.setattr(clf, "HELD_TREE_ROWS", 0)
    monkeypatch.setattr(deep_forest, "TREE_BRANCH_ROWS", 200)
    fitted = fit_model_set(rows, width=4, kinds=(DECISION_TREE,))
    fitted.write_store(spark, scratch)
    tree = load_for_prediction(spark, DECISION_TREE, scratch)
    assert isinstance(fitted[DECISION_TREE], DeepForest) and isinstance(tree, DeepForest)
    scored = clf.predict_ml(whole, predict_kind(spark, DECISION_TREE, tree, rows, "stored"), "whole").persist()
    assert scored.count() == 1500
    assert hits(scored, "stored") == hits(scored, "whole")
    described = describe_model_store(spark, scratch).first()
    nodes = clf.tree_nodes(spark, f"{scratch}/dtModel").collect()
    assert sorted(r["node_id"] for r in nodes) == list(range(len(nodes)))
    assert abs(len(nodes) - whole.numNodes) <= 0.02 * whole.numNodes
    assert (described["num_trees"], described["max_depth"]) == (1, max(r["depth"] for r in nodes))
    assert len(nodes) == 2 * sum(not r["is_leaf"] for r in nodes) + 1
    assert [(r["depth"], r["is_leaf"]) for r in nodes if r["node_id"] == 0] == [(0, False)]
    assert all((r["feature"] is None) == (r["threshold"] is None) == r["is_leaf"] for r in nodes)


def test_models_kept_as_tables_are_fitted_once_for_requests_in_any_order(spark):
    rows, sets = samples(spark, 200), {}
    fitted = fit_model_set(rows, width=4, kinds=(RANDOM_FOREST,), num_trees=2)
    held_set(sets, ("master",), 4).models.update(fitted.models)
    held_set(sets, ("drop",), 4).models[DECISION_TREE] = clf.fit_decision_tree(rows)  # small, so the driver holds it
    assert held_set(sets, ("master",), 4)[RANDOM_FOREST] is fitted[RANDOM_FOREST]
    held_set(sets, ("other",), 4)
    assert sorted(sets) == [("master",), ("other",)]


def test_all_rows_vote_in_as_few_blocks_as_hold_them(spark, monkeypatch):
    rows = samples(spark, 300)
    forest = clf.fit_random_forest(rows, num_trees=3)
    packed = []
    blocks = deep_forest._blocks
    monkeypatch.setattr(deep_forest, "_blocks", lambda some: packed.append(blocks(some)) or packed[-1])
    assert clf.predict_by_vote(forest, rows.repartition(7)).where("prediction is not null").count() == 300
    assert packed[0].count() == 1
