"""Fitting the four classifiers together and scoring with all of them at once.

A :class:`ModelSet` holds the fitted models of one training run.  Training
rows are persisted once and shared by the four fits.  Scoring puts every
model's prediction in its own column of one projection, so comparing models
reads the scored rows a single time.

Jobs keep fitted sets per application, keyed by the signature (path, size,
modification time) of their input tables, so jobs that train on the same
unchanged input in one application fit once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.functions.parsing import DEFAULT_WIDTH
from gradeflow.functions.vectors import finite_features, usable_features
from gradeflow.operators import classifiers as clf
from gradeflow.operators.deep_forest import DeepForest
from gradeflow.operators.naive_bayes import fit_naive_bayes
from gradeflow.operators.store import (
    DECISION_TREE,
    LOGISTIC_REGRESSION,
    MODEL_KINDS,
    NAIVE_BAYES,
    RANDOM_FOREST,
    load_model,
    model_path,
    save_model,
)
from gradeflow.session import input_signature, work_root


@dataclass
class ModelSet:
    """The fitted models of one training run, by kind."""

    models: dict
    width: int = DEFAULT_WIDTH

    def __getitem__(self, kind: str):
        return self.models[kind]

    def trees_on_driver(self) -> bool:
        return any(kind in self.models and not isinstance(self.models[kind], DeepForest) for kind in (DECISION_TREE, RANDOM_FOREST))

    def write_store(self, spark: SparkSession, root: str) -> None:
        """Save every model under ``root`` (replacing only its folder)."""
        for kind, model in self.models.items():
            save_model(spark, kind, model, model_path(root, kind))


def held_set(sets: dict, key: tuple, width: int) -> ModelSet:
    """The model set kept for ``key``.  Sets of other inputs that hold trees on the
    driver are let go first; those whose trees are tables stay."""
    if key not in sets:
        for other in [k for k, held in sets.items() if held.trees_on_driver()]:
            del sets[other]
        sets[key] = ModelSet({}, width)
    return sets[key]


def fit_model_set(
    train: DataFrame,
    width: int = DEFAULT_WIDTH,
    kinds: tuple[str, ...] = MODEL_KINDS,
    num_trees: int = clf.FOREST_TREES,
) -> ModelSet:
    """Fit the requested kinds on ``label, features`` rows.

    NaN and infinite measures count as 0.  Every model is fitted on every row.
    """
    selected = train.select(F.col("label").cast("double").alias("label"), "features")
    spark = train.sparkSession
    work_root(spark)  # tree learners checkpoint their node-id cache here
    cached = selected.persist(StorageLevel.MEMORY_AND_DISK)
    n_rows = cached.count()
    parts = clf.training_partitions(n_rows)
    rows = cached.coalesce(parts) if parts < cached.rdd.getNumPartitions() else cached
    finite = rows.withColumn("features", finite_features(F.col("features")))
    try:
        models = {}
        if NAIVE_BAYES in kinds:
            models[NAIVE_BAYES] = fit_naive_bayes(rows, width)
        if LOGISTIC_REGRESSION in kinds:
            models[LOGISTIC_REGRESSION] = clf.fit_logistic_regression(finite)
        if DECISION_TREE in kinds:
            models[DECISION_TREE] = clf.fit_decision_tree(finite)
        if RANDOM_FOREST in kinds:
            models[RANDOM_FOREST] = clf.fit_random_forest(finite, num_trees=num_trees)
    finally:
        cached.unpersist()
    return ModelSet({k: models[k] for k in MODEL_KINDS if k in models}, width)


def predict_kind(
    spark: SparkSession,
    kind: str,
    model,
    df: DataFrame,
    prediction_col: str = "prediction",
    features_col: str = "features",
) -> DataFrame:
    """Add one model's prediction; forests vote by majority."""
    if kind == NAIVE_BAYES:
        return model.transform(df, features_col, prediction_col)
    finite = df.withColumn("_finite", finite_features(F.col(features_col)))
    predict = clf.predict_by_vote if kind == RANDOM_FOREST else clf.predict_ml
    return predict(model, finite, prediction_col, "_finite").drop("_finite")


def prediction_column(kind: str) -> str:
    return f"prediction_{kind}"


def score_with(
    spark: SparkSession, model_set: ModelSet, df: DataFrame, features_col: str = "features",
    kinds: tuple[str, ...] | None = None,
) -> DataFrame:
    """Add ``prediction_<kind>`` for each model, in one projection chain."""
    out = df
    for kind in kinds or tuple(model_set.models):
        out = predict_kind(spark, kind, model_set[kind], out, prediction_column(kind), features_col)
    return out


def predict_usable(
    spark: SparkSession, kind: str, model, df: DataFrame, width: int = DEFAULT_WIDTH,
    features_col: str = "x", prediction_col: str = "prediction",
) -> DataFrame:
    """Predict where ``features_col`` is usable and leave null elsewhere.

    Unusable arrays are swapped for zeros before the model sees them (so the
    model never fails on a null or short vector) and their prediction is
    nulled afterwards; all rows stay in one pass.
    """
    ok = usable_features(F.col(features_col), width)
    safe = df.withColumn("_usable", ok).withColumn(
        "_features",
        F.when(F.col("_usable"), F.col(features_col)).otherwise(
            F.array_repeat(F.lit(0.0), width)
        ),
    )
    scored = predict_kind(spark, kind, model, safe, "_prediction", "_features")
    return scored.withColumn(
        prediction_col, F.when(F.col("_usable"), F.col("_prediction"))
    ).drop("_usable", "_features", "_prediction")


_LOADED: dict = {}


def load_for_prediction(spark: SparkSession, kind: str, root: str):
    """Load one stored model.

    The latest load of each folder is kept per application, keyed by the
    folder's size and modification time: scoring the same unchanged store
    again does not rebuild the model on the driver, and a rewritten folder
    replaces the copy held for it (so old models are not kept alive).
    """
    path = model_path(root, kind)
    key = (spark.sparkContext.applicationId, kind, path)
    signature = input_signature(spark, path)
    held = _LOADED.get(key)
    if held is None or held[0] != signature:
        _LOADED.pop(key, None)
        if kind == RANDOM_FOREST:
            for other in [k for k in _LOADED if k[1] == RANDOM_FOREST]:
                del _LOADED[other]  # one forest at a time on the driver
        _LOADED[key] = (signature, load_model(spark, kind, path))
    return _LOADED[key][1]
