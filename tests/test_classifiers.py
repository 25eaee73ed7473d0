"""pyspark.ml classifiers: no-intercept margins, tree thresholds, forest votes."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from gradeflow.operators import classifiers as clf

SCHEMA = "sample_id bigint, label double, features array<double>"


def conflicting(spark, n=1000, seed=1):
    """Rows whose features collide with different labels, so leaves are impure."""
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 4, (n, 3)).astype(float)
    y = rng.integers(2, 6, n).astype(float)
    rows = [(i, float(y[i]), x[i].tolist()) for i in range(n)]
    return spark.createDataFrame(rows, SCHEMA)


def test_logistic_regression_has_ten_classes_and_no_intercept(spark):
    df = conflicting(spark, 400)
    model = clf.fit_logistic_regression(df)
    assert model.numClasses == 10 and model.numFeatures == 3
    assert np.allclose(model.interceptVector.toArray(), 0.0)
    weights = {r["label"]: np.array(r["weights"]) for r in clf.logistic_weights(spark, model).collect()}
    scored = clf.predict_ml(model, df.limit(100)).collect()
    for r in scored:
        margins = [float(weights[float(c)] @ np.array(r["features"])) for c in range(10)]
        assert r["prediction"] == float(int(np.argmax(margins)))


def test_tree_threshold_and_node_table(spark, scratch):
    df = spark.createDataFrame(
        [(1, 2.0, [1.0]), (2, 2.0, [2.0]), (3, 5.0, [3.0]), (4, 5.0, [4.0])], SCHEMA
    )
    model = clf.fit_decision_tree(df)
    assert model.numNodes == 3 and model.numClasses == 10
    test = spark.createDataFrame([(5, 0.0, [2.5]), (6, 0.0, [2.6])], SCHEMA)
    assert [r["prediction"] for r in clf.predict_ml(model, test).orderBy("sample_id").collect()] == [2.0, 5.0]
    path = f"{scratch}/dtModel"
    model.write().overwrite().save(path)
    nodes = {r["node_id"]: r for r in clf.tree_nodes(spark, path).collect()}
    assert len(nodes) == 3
    root = nodes[0]
    assert (root["depth"], root["feature"], root["threshold"], root["is_leaf"]) == (0, 0, 2.5, False)
    leaves = [r for r in nodes.values() if r["is_leaf"]]
    assert sorted(r["prediction"] for r in leaves) == [2.0, 5.0]
    assert all(r["depth"] == 1 and r["feature"] is None for r in leaves)


def test_deep_tree_depths_are_consistent(spark, scratch):
    df = conflicting(spark, 600, seed=5)
    model = clf.fit_decision_tree(df)
    path = f"{scratch}/dtModel"
    model.write().overwrite().save(path)
    nodes = clf.tree_nodes(spark, path).collect()
    assert len(nodes) == model.numNodes
    assert max(r["depth"] for r in nodes) == model.depth <= 30
    inner = sum(1 for r in nodes if not r["is_leaf"])
    assert len(nodes) == 2 * inner + 1


def test_forest_hard_vote_is_the_majority_of_tree_votes(spark):
    data = conflicting(spark)
    train, test = data.where("sample_id < 800").repartition(2), data.where("sample_id >= 800")
    forest = clf.fit_random_forest(train, num_trees=15)
    hard = {r["sample_id"]: r["prediction"] for r in clf.predict_by_vote(forest, test).collect()}
    soft = {r["sample_id"]: r["prediction"] for r in clf.predict_ml(forest, test).collect()}
    framed = test.withColumn("v", array_to_vector(F.col("features")))
    per_tree = {}
    for t, tree in enumerate(forest.trees):
        out = tree.transform(framed, {tree.featuresCol: "v", tree.predictionCol: "p",
                                      tree.rawPredictionCol: "", tree.probabilityCol: ""})
        for r in out.select("sample_id", "p").collect():
            per_tree.setdefault(r["sample_id"], []).append(r["p"])
    expected = {}
    for sid, votes in per_tree.items():
        counts = Counter(votes)
        top = max(counts.values())
        expected[sid] = min(c for c, k in counts.items() if k == top)
    assert hard == expected
    assert len(hard) == 200


def test_leaf_classes_are_the_same_however_the_forest_is_printed(spark, monkeypatch):
    forest = clf.fit_random_forest(conflicting(spark, 300), num_trees=4)
    at_once = clf.leaf_classes(forest)
    monkeypatch.setattr(clf, "NODES_PRINTED_AT_ONCE", 0)
    assert at_once == clf.leaf_classes(forest)
    assert [len(classes) for classes in at_once] == [(tree.numNodes + 1) // 2 for tree in forest.trees]


def test_forest_trees_table(spark):
    forest = clf.fit_random_forest(conflicting(spark, 300), num_trees=7)
    rows = clf.forest_trees(spark, forest).collect()
    assert [r["tree_id"] for r in rows] == list(range(7))
    assert all(r["nodes"] == 2 * r["leaves"] - 1 and r["depth"] <= 30 for r in rows)


@pytest.mark.parametrize("n_trees", [3])
def test_forest_uses_seed_and_feature_subsets(spark, n_trees):
    forest = clf.fit_random_forest(conflicting(spark, 200), num_trees=n_trees)
    assert forest.getSeed() == clf.FOREST_SEED and forest.getFeatureSubsetStrategy() == "auto"
    assert forest.getMaxDepth() == 30 and forest.getMaxBins() == 32 and forest.getImpurity() == "gini"
