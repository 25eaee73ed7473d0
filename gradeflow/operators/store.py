"""The model store: one folder per model kind under a store root.

=====================  ===========  ==========
model                  folder       model type
=====================  ===========  ==========
logistic_regression    lrModel      0
naive_bayes            nbModel      1
decision_tree          dtModel      2
random_forest          rndfModel    any other integer
=====================  ===========  ==========

Models are written with their standard writers on whatever file system the
root is on.  Saving replaces only the model's own folder; other files under
the root are left alone, and a failed write raises.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.operators.deep_forest import DeepForest
from gradeflow.operators.naive_bayes import NaiveBayesModel
from gradeflow.session import list_children, path_exists

LOGISTIC_REGRESSION = "logistic_regression"
NAIVE_BAYES = "naive_bayes"
DECISION_TREE = "decision_tree"
RANDOM_FOREST = "random_forest"
MODEL_KINDS = (LOGISTIC_REGRESSION, NAIVE_BAYES, DECISION_TREE, RANDOM_FOREST)

# Folder of each model kind under a store root.
FOLDERS = {
    LOGISTIC_REGRESSION: "lrModel",
    NAIVE_BAYES: "nbModel",
    DECISION_TREE: "dtModel",
    RANDOM_FOREST: "rndfModel",
}
# Model type numbers used by the scorer; any other integer means random_forest.
MODEL_TYPES = {LOGISTIC_REGRESSION: 0, NAIVE_BAYES: 1, DECISION_TREE: 2, RANDOM_FOREST: 3}

_ML_CLASSES = {
    LOGISTIC_REGRESSION: LogisticRegressionModel,
    DECISION_TREE: DecisionTreeClassificationModel,
    RANDOM_FOREST: RandomForestClassificationModel,
}


def kind_for_type(model_type: int) -> str:
    """0 logistic regression, 1 naive Bayes, 2 decision tree, else forest."""
    return {0: LOGISTIC_REGRESSION, 1: NAIVE_BAYES, 2: DECISION_TREE}.get(model_type, RANDOM_FOREST)


def model_path(root: str, kind: str) -> str:
    return f"{root.rstrip('/')}/{FOLDERS[kind]}"


def save_model(spark: SparkSession, kind: str, model, path: str) -> None:
    if kind == NAIVE_BAYES:
        model.save(spark, path)
    elif isinstance(model, DeepForest):
        model.save(path)
    else:
        model.write().overwrite().save(path)


def _is_table(spark: SparkSession, path: str) -> bool:
    """Whether the model is a table itself; ``pyspark.ml`` writes folders for metadata and data."""
    return path_exists(spark, path) and "metadata" not in list_children(spark, path)


def load_model(spark: SparkSession, kind: str, path: str):
    if kind == NAIVE_BAYES:
        return NaiveBayesModel.load(spark, path)
    if kind in (DECISION_TREE, RANDOM_FOREST) and _is_table(spark, path):
        return DeepForest(spark, path)
    return _ML_CLASSES[kind].load(path)


def replace_model_store(spark: SparkSession, models: dict, root: str) -> DataFrame:
    """Write every model into its folder under ``root``, replacing only those
    folders, then load each back.  Returns ``folder, model, loadable``."""
    for kind, model in models.items():
        save_model(spark, kind, model, model_path(root, kind))
    rows = []
    for kind in models:
        load_model(spark, kind, model_path(root, kind))
        rows.append((FOLDERS[kind], kind, True))
    return spark.createDataFrame(rows, "folder string, model string, loadable boolean")


def describe_model(kind: str, model) -> tuple:
    """(num_features, num_classes, num_trees, max_depth) of a loaded model."""
    if kind == NAIVE_BAYES:
        return model.num_features, model.num_classes, None, None
    if kind == LOGISTIC_REGRESSION:
        return model.numFeatures, model.numClasses, None, None
    if isinstance(model, DeepForest):
        trees = model.trees().agg(F.count("tree_id").alias("n"), F.max("depth").alias("depth")).first()
        return model.numFeatures, model.numClasses, trees["n"], trees["depth"]
    if kind == DECISION_TREE:
        return model.numFeatures, model.numClasses, 1, model.depth
    return model.numFeatures, model.numClasses, model.getNumTrees, max(t.depth for t in model.trees)


def describe_model_store(spark: SparkSession, root: str) -> DataFrame:
    """One row per model folder present under ``root``."""
    rows = []
    for kind in MODEL_KINDS:
        path = model_path(root, kind)
        if not path_exists(spark, path):
            continue
        nf, nc, nt, depth = describe_model(kind, load_model(spark, kind, path))
        rows.append((FOLDERS[kind], kind, int(nf), int(nc), nt, depth))
    return spark.createDataFrame(
        rows,
        "folder string, model string, num_features int, num_classes int, num_trees int, max_depth int",
    )


def copy_model(spark: SparkSession, kind: str, source: str, target: str) -> None:
    """Copy a stored model to ``target``, replacing a model of the same kind there.

    Spark copies the stored rows as they are; no model is built on the driver.
    """
    if _is_table(spark, source):
        spark.read.parquet(source).write.mode("overwrite").parquet(target)
        return
    for part in list_children(spark, source):
        rows, out = f"{source}/{part}", f"{target}/{part}"
        if part == "metadata":
            spark.read.text(rows).coalesce(1).write.mode("overwrite").text(out)
        else:
            spark.read.parquet(rows).write.mode("overwrite").parquet(out)
