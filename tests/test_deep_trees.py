"""Deep trees whose lower branches are grown apart equal those that pyspark.ml grows whole."""

import numpy as np
import pytest

from gradeflow.operators import classifiers as clf
from gradeflow.operators import deep_trees


def samples(spark, n=1500, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 25, (n, 4)) * 0.5
    y = np.clip(x[:, 0] // 3 + x[:, 2] // 5 + rng.integers(0, 3, n), 0, 8) + 1
    return spark.createDataFrame([(float(label), row.tolist()) for label, row in zip(y, x)], "label double, features array<double>").repartition(3)


def predicted(model, rows):
    return [r["prediction"] for r in clf.predict_ml(model, rows).orderBy("features", "label").collect()]


@pytest.mark.parametrize("branch_rows", [1_000_000, 300])
def test_tree_with_branches_equals_the_whole_one(spark, monkeypatch, branch_rows):
    rows = samples(spark)
    whole = clf.fit_decision_tree(rows)
    monkeypatch.setattr(clf, "WHOLE_TREE_ROWS", 0)
    monkeypatch.setattr(deep_trees, "TOP_LEVELS", 2)
    monkeypatch.setattr(deep_trees, "BRANCH_ROWS", branch_rows)
    tree = clf.fit_decision_tree(rows)
    assert (tree.numClasses, tree.numFeatures, tree.getMaxDepth()) == (10, 4, 30)
    assert abs(tree.numNodes - whole.numNodes) <= 0.02 * whole.numNodes  # equally good splits may be taken in another order
    hits = [sum(p == r["label"] for p, r in zip(predicted(m, rows), rows.orderBy("features", "label").collect())) for m in (tree, whole)]
    assert hits[0] == hits[1]


def test_depth_limit_holds_across_branches(spark, monkeypatch, scratch):
    monkeypatch.setattr(clf, "WHOLE_TREE_ROWS", 0)
    monkeypatch.setattr(deep_trees, "TOP_LEVELS", 2)
    tree = clf.fit_decision_tree(samples(spark), max_depth=5)
    assert tree.depth == 5
    tree.write().overwrite().save(f"{scratch}/dtModel")
    nodes = clf.tree_nodes(spark, f"{scratch}/dtModel").collect()
    assert sorted(r["node_id"] for r in nodes) == list(range(tree.numNodes))
    assert {r["threshold"] % 0.5 for r in nodes if not r["is_leaf"]} == {0.0}


def test_branch_splits_at_the_purest_cut_and_joins_equal_leaves():
    bins = np.array([[0, 5], [1, 5], [2, 5], [3, 5]], np.int8)
    found = deep_trees.grow_branch(bins, np.array([2, 2, 7, 7]), np.array([1.0, 3.0, 1.0, 1.0]), 30, 10, 32)
    assert found["left"].tolist() == [1, -1, -1]
    assert (found["feature"][0], found["bin"][0]) == (0, 1)
    assert found["counts"].argmax(1).tolist() == [2, 2, 7]
    # The best split makes the leaves purer, yet both predict class 2.
    same = deep_trees.grow_branch(np.array([[0], [1], [1]], np.int8), np.array([2, 2, 7]), np.array([3.0, 2.0, 1.0]), 30, 10, 32)
    assert same["left"].tolist() == [-1] and same["counts"][0, 7] == 1


def test_cuts_found_from_rows_equal_those_from_counts_of_every_bin():
    rng = np.random.default_rng(4)
    node, labels = rng.integers(0, 60, 500), rng.integers(0, 10, 500)
    order = np.lexsort((labels, node))
    node, labels, value, weights = np.unique(node, return_inverse=True)[1][order], labels[order], rng.integers(0, 32, 500), rng.integers(1, 4, 500)
    counts = np.zeros((node.max() + 1, 10), np.int64)
    np.add.at(counts, (node, labels), weights)
    few = deep_trees._NodeRows(node, labels, weights, counts, 32)
    for found, expected in zip(few.best_cuts(value), deep_trees._cuts_by_bin(node, value, labels, weights, counts, 32)):
        assert found.tolist() == expected.tolist()
