"""Logistic regression, decision tree and random forest on ``pyspark.ml``.

Examples arrive as ``label double, features array<double>``; the label gets
nominal metadata with ``NUM_CLASSES`` values so that every model has all ten
classes whether or not each occurs in training.

* Logistic regression: multinomial, no intercept, no penalty, L-BFGS for at
  most 100 iterations with tolerance 1e-6, internal standardization.
* Decision tree: Gini, depth up to 30, 32 bins, all features continuous.
* Random forest: 500 trees on bootstrap samples, ceil(sqrt(d)) features per
  node, Gini, depth up to 30, 32 bins, seed 12345.

Deep trees are grown with node-id caching (``cacheNodeIds``) so each pass
does not re-route every row from the root, with the id cache checkpointed
into the shared checkpoint folder, and with a larger per-pass statistics
budget so more nodes are split per pass over the data.  Split statistics are
aggregated per input partition, so the training rows are kept in about one
partition per few thousand rows (see :func:`training_partitions`) rather than in however
many partitions the upstream shuffle produced.

A decision tree on many rows is grown in branches (:mod:`gradeflow.operators.deep_trees`).  On still
more rows its nodes would fill Spark's driver, so it is a table, as a forest on many rows is
(:mod:`gradeflow.operators.deep_forest`).

Forest voting.  ``RandomForestClassificationModel.transform`` averages each
tree's leaf class shares (a soft vote).  For a hard vote, where every tree casts
one vote for its leaf's majority class, the forest names the leaf that a row
reaches in each tree, and a list of all leaves' classes, one byte each, turns
leaves into votes.  Scoring stays a projection in the JVM and needs no second forest.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.functions.parsing import NUM_CLASSES
from gradeflow.operators.deep_forest import DeepForest, fit_deep_forest, fit_table_tree
from gradeflow.operators.deep_trees import fit_deep_tree
from gradeflow.session import new_run_dir, path_exists

VECTOR_COL = "_vector"
LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": NUM_CLASSES, "name": "label"}}

# Per-task memory for the split statistics of one pass over the data, in MB.
# Every running task holds a buffer of this size, so it must fit an
# executor's heap divided by its cores.
TREE_STATS_MEMORY_MB = 512
FOREST_TREES = 500
FOREST_SEED = 12345
TREE_SEED = 0
MAX_DEPTH = 30
MAX_BINS = 32


def ml_frame(examples: DataFrame, features_col: str = "features", label_col: str = "label") -> DataFrame:
    """Add the vector column (and class metadata on the label) for pyspark.ml."""
    df = examples.withColumn(VECTOR_COL, array_to_vector(F.col(features_col)))
    if label_col in df.columns:
        df = df.withColumn(label_col, F.col(label_col).cast("double")).withMetadata(
            label_col, LABEL_METADATA
        )
    return df


# Rows that a partition should hold when training.
ROWS_PER_PARTITION = 5000


def training_partitions(rows: int) -> int:
    """Partitions in proportion to the rows, whatever the cluster's size.  Smaller
    ones would each add a full copy of every node's split statistics to each pass."""
    return max(1, -(-rows // ROWS_PER_PARTITION))


def bounded_rows(examples: DataFrame, n_rows: int, limit: int) -> DataFrame:
    """About ``limit`` of ``n_rows`` examples, chosen by a hash of their values;
    all of them if there are no more than that."""
    if n_rows <= limit:
        return examples
    share = F.pmod(F.xxhash64("label", "features"), F.lit(1 << 30)) / float(1 << 30)
    return examples.where(share < limit / n_rows).coalesce(training_partitions(limit))


def logistic_regression(max_iter: int = 100, tol: float = 1e-6) -> LogisticRegression:
    return LogisticRegression(
        featuresCol=VECTOR_COL,
        labelCol="label",
        family="multinomial",
        fitIntercept=False,
        regParam=0.0,
        elasticNetParam=0.0,
        maxIter=max_iter,
        tol=tol,
        standardization=True,
    )


def fit_logistic_regression(
    examples: DataFrame, max_iter: int = 100, tol: float = 1e-6
) -> LogisticRegressionModel:
    return logistic_regression(max_iter, tol).fit(ml_frame(examples))


def decision_tree(max_depth: int = MAX_DEPTH, max_bins: int = MAX_BINS, seed: int = TREE_SEED) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        featuresCol=VECTOR_COL,
        labelCol="label",
        impurity="gini",
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
        cacheNodeIds=True,
        checkpointInterval=10,
        maxMemoryInMB=TREE_STATS_MEMORY_MB,
    )


# Rows up to which pyspark.ml grows all levels of a decision tree, and up to which it keeps the nodes on the driver.
WHOLE_TREE_ROWS, HELD_TREE_ROWS = 50_000, 100_000


def fit_decision_tree(
    examples: DataFrame, max_depth: int = MAX_DEPTH, max_bins: int = MAX_BINS, seed: int = TREE_SEED
) -> DecisionTreeClassificationModel | DeepForest:
    n_rows = examples.count()
    if n_rows > HELD_TREE_ROWS:
        return fit_table_tree(examples, max_depth, max_bins, NUM_CLASSES)
    tree = decision_tree(max_depth, max_bins, seed)
    if n_rows > WHOLE_TREE_ROWS:
        return fit_deep_tree(examples, tree, NUM_CLASSES, ml_frame)
    return tree.fit(ml_frame(examples))


# Rows up to which pyspark.ml grows a forest, whose nodes it keeps on the driver.
WHOLE_FOREST_ROWS = 2_000


def fit_random_forest(
    examples: DataFrame,
    num_trees: int = FOREST_TREES,
    max_depth: int = MAX_DEPTH,
    max_bins: int = MAX_BINS,
    seed: int = FOREST_SEED,
) -> RandomForestClassificationModel | DeepForest:
    if examples.count() > WHOLE_FOREST_ROWS:
        return fit_deep_forest(examples, num_trees, max_depth, max_bins, seed, NUM_CLASSES)
    rf = RandomForestClassifier(
        featuresCol=VECTOR_COL,
        labelCol="label",
        numTrees=num_trees,
        featureSubsetStrategy="auto",
        impurity="gini",
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
        bootstrap=True,
        subsamplingRate=1.0,
        cacheNodeIds=True,
        checkpointInterval=10,
        maxMemoryInMB=TREE_STATS_MEMORY_MB,
    )
    return rf.fit(ml_frame(examples))


def predict_ml(
    model, df: DataFrame, prediction_col: str = "prediction", features_col: str = "features"
) -> DataFrame:
    """Apply a pyspark.ml classifier to a frame with a feature array column.

    Only the prediction column is kept; raw scores and probabilities are not
    produced.
    """
    if isinstance(model, DeepForest):
        return model.predict(df, prediction_col, features_col, shares=True)
    params = {model.predictionCol: prediction_col}
    if hasattr(model, "rawPredictionCol"):
        params[model.rawPredictionCol] = ""
    if hasattr(model, "probabilityCol"):
        params[model.probabilityCol] = ""
    framed = df.withColumn(VECTOR_COL, array_to_vector(F.col(features_col)))
    return model.transform(framed, params).drop(VECTOR_COL)


# Nodes up to which a forest is printed in one piece.  Each call takes a while, however
# short its answer, but the text of a large forest would fill the driver.
NODES_PRINTED_AT_ONCE = 1_500_000


def leaf_classes(forest: RandomForestClassificationModel) -> list[bytes]:
    """Class of each leaf of each tree, leaves from left to right, one byte each.

    Read from the printed form of the trees in memory.
    """
    if forest.totalNumNodes <= NODES_PRINTED_AT_ONCE:
        trees = re.split(r"\n +Tree \d+ \(weight", forest.toDebugString)[1:]
    else:
        trees = (tree.toDebugString() for tree in forest._java_obj.trees())
    return [bytes(map(int, re.findall(r"Predict: (\d+)", tree))) for tree in trees]


def _times(array: str, value: bytes) -> Column:
    return F.size(F.filter(array, lambda v: v == F.lit(value)))


def predict_by_vote(
    forest: RandomForestClassificationModel | DeepForest, df: DataFrame, prediction_col: str = "prediction",
    features_col: str = "features",
) -> DataFrame:
    """The class that most trees vote for; ties go to the smallest."""
    if isinstance(forest, DeepForest):
        return forest.predict(df, prediction_col, features_col)
    if not hasattr(forest, "_leaf_classes"):
        forest._leaf_classes = leaf_classes(forest)
    params = {forest.predictionCol: "", forest.rawPredictionCol: "", forest.probabilityCol: "", forest.leafCol: "_leaf"}
    framed = df.withColumn(VECTOR_COL, array_to_vector(F.col(features_col)))
    reached = forest.transform(framed, params).drop(VECTOR_COL)
    trees = F.expr(f"array({', '.join(f"X'{classes.hex()}'" for classes in forest._leaf_classes)})")
    votes = F.zip_with(vector_to_array("_leaf"), trees, lambda leaf, classes: F.substring(classes, leaf.cast("int") + 1, F.lit(1)))
    counted = reached.withColumn("_votes", votes)
    counts = F.array(*[_times("_votes", bytes([c])) for c in range(forest.numClasses)])
    best = F.array_position(counts, F.array_max(counts)) - 1
    return counted.withColumn(prediction_col, best.cast("double")).drop("_leaf", "_votes")


def tree_nodes(spark: SparkSession, tree_path: str, out: str | None = None) -> DataFrame:
    """Nodes of a saved decision tree with their depth (root 0), written as a
    table at ``out`` (a fresh folder by default) and read back.

    Every node starts with a link to its parent.  Each round joins the links with
    themselves, which doubles their length, until all end at the root: five rounds
    for the deepest tree there can be.
    """
    out = out or new_run_dir(spark, "tree-nodes")
    if not path_exists(spark, f"{tree_path}/data"):
        DeepForest(spark, tree_path).nodes().write.mode("overwrite").parquet(out)
        return spark.read.parquet(out)
    nodes = spark.read.parquet(f"{tree_path}/data")
    inner = nodes.where("leftChild <> -1")
    links = inner.select(F.explode(F.array("leftChild", "rightChild")).alias("id"), F.col("id").alias("above"), F.lit(1).alias("steps"))
    while True:
        step = new_run_dir(spark, "tree-links")
        links.write.parquet(step)
        links = spark.read.parquet(step)
        if links.where("above <> 0").isEmpty():
            break
        further = links.select(F.col("id").alias("above"), F.col("above").alias("_above"), F.col("steps").alias("_steps"))
        links = links.join(further, "above", "left").select(
            "id", F.coalesce("_above", "above").alias("above"), (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"))
    leaf = F.col("leftChild") == -1
    table = nodes.join(links, "id", "left").select(
        F.col("id").alias("node_id"),
        F.coalesce("steps", F.lit(0)).alias("depth"),
        F.when(~leaf, F.col("split.featureIndex")).alias("feature"),
        F.when(~leaf, F.get("split.leftCategoriesOrThreshold", F.lit(0))).alias("threshold"),
        "prediction",
        leaf.alias("is_leaf"),
    )
    table.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def forest_trees(spark: SparkSession, forest: RandomForestClassificationModel | DeepForest) -> DataFrame:
    """One row per tree of a fitted forest: size, depth and leaves."""
    if isinstance(forest, DeepForest):
        return forest.trees()
    rows = [
        (i, t.numNodes, t.depth, (t.numNodes + 1) // 2) for i, t in enumerate(forest.trees)
    ]
    return spark.createDataFrame(rows, "tree_id int, nodes int, depth int, leaves int")


def logistic_weights(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    """One row per class: its weight vector in original feature units."""
    matrix = model.coefficientMatrix.toArray()
    rows = [(float(c), [float(w) for w in matrix[c]]) for c in range(matrix.shape[0])]
    return spark.createDataFrame(rows, "label double, weights array<double>")
