"""Jobs fed from the typed sample table (``graded_samples``).

Examples are the usable current samples (see
:func:`gradeflow.operators.samples.labeled_vectors`): the train split
(``sample_id`` not divisible by 5) fits the models and the holdout split is
scored.  Each function takes the Spark session and the folder holding the
tables, plus optional output locations, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.functions.parsing import DEFAULT_WIDTH, LABEL_OFFSET
from gradeflow.functions.times import as_instants
from gradeflow.operators import classifiers as clf
from gradeflow.operators import metrics
from gradeflow.operators import samples as smp
from gradeflow.operators.store import (
    DECISION_TREE,
    LOGISTIC_REGRESSION,
    MODEL_KINDS,
    NAIVE_BAYES,
    RANDOM_FOREST,
    describe_model_store,
    kind_for_type,
    model_path,
    replace_model_store,
    save_model,
)
from gradeflow.plans.modeling import (
    ModelSet,
    fit_model_set,
    held_set,
    load_for_prediction,
    predict_kind,
    predict_usable,
    prediction_column,
    score_with,
)
from gradeflow.session import input_signature, new_run_dir
from gradeflow.sources.versions import read_version, write_version
from gradeflow.sources.tables import GRADE_SCALE, GRADED_SAMPLES, read_table, table_path

_SETS: dict = {}


def examples(spark: SparkSession, tables_dir: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Usable current samples: ``sample_id, label, features, split``."""
    return smp.examples_from_table(spark, tables_dir, width)


def _split(df: DataFrame, name: str) -> DataFrame:
    return df.where(F.col("split") == name)


def holdout_examples(spark: SparkSession, tables_dir: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    return _split(examples(spark, tables_dir, width), smp.HOLDOUT)


def table_model_set(
    spark: SparkSession,
    tables_dir: str,
    kinds: tuple[str, ...] = MODEL_KINDS,
    width: int = DEFAULT_WIDTH,
) -> ModelSet:
    """Models fitted on the train split, fitted once per input version.

    Kinds are fitted on demand and kept per application; asking again for a
    kind already fitted on the same unchanged table reuses it.
    """
    sig = input_signature(spark, table_path(tables_dir, GRADED_SAMPLES))
    key = (spark.sparkContext.applicationId, "table", sig, width)
    entry = held_set(_SETS, key, width)
    missing = tuple(k for k in kinds if k not in entry.models)
    if missing:
        train = _split(examples(spark, tables_dir, width), smp.TRAIN)
        fitted = fit_model_set(train, width, missing)
        entry.models.update(fitted.models)
    return entry


def _holdout_scored(spark: SparkSession, tables_dir: str, kinds: tuple[str, ...]) -> DataFrame:
    model_set = table_model_set(spark, tables_dir, kinds)
    return score_with(spark, model_set, holdout_examples(spark, tables_dir), kinds=kinds)


def predictions(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    """``sample_id, label, prediction`` of one model on the holdout split."""
    scored = _holdout_scored(spark, tables_dir, (kind,))
    return scored.select("sample_id", "label", F.col(prediction_column(kind)).alias("prediction"))


def predict_logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predictions(spark, tables_dir, LOGISTIC_REGRESSION)


def predict_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predictions(spark, tables_dir, NAIVE_BAYES)


def predict_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predictions(spark, tables_dir, DECISION_TREE)


def predict_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predictions(spark, tables_dir, RANDOM_FOREST)


def predict_random_forest_soft_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Averaged leaf class shares, beside whether it matches the hard vote."""
    model_set = table_model_set(spark, tables_dir, (RANDOM_FOREST,))
    holdout = holdout_examples(spark, tables_dir)
    hard = score_with(spark, model_set, holdout, kinds=(RANDOM_FOREST,))
    both = clf.predict_ml(model_set[RANDOM_FOREST], hard, "soft")
    return both.select(
        "sample_id",
        "label",
        F.col("soft").alias("prediction"),
        (F.col("soft") == F.col(prediction_column(RANDOM_FOREST))).alias("agrees"),
    )


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.accuracy(predict_naive_bayes(spark, tables_dir))


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.confusion_counts(predict_naive_bayes(spark, tables_dir))


def per_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.per_class_metrics(predict_naive_bayes(spark, tables_dir))


def multiclass_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.multiclass_summary(predict_naive_bayes(spark, tables_dir))


def _all_columns() -> dict[str, str]:
    return {kind: prediction_column(kind) for kind in MODEL_KINDS}


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout accuracy of all four models, read in one pass."""
    return metrics.compare_models(_holdout_scored(spark, tables_dir, MODEL_KINDS), _all_columns())


def select_best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.select_best_model(compare_models(spark, tables_dir))


def model_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.model_agreement(_holdout_scored(spark, tables_dir, MODEL_KINDS), _all_columns())


def to_labeled_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return examples(spark, tables_dir)


def upsert_latest_samples(
    spark: SparkSession, tables_dir: str, table: str | None = None
) -> DataFrame:
    """Merge the sample table into a current-samples table at ``table``.

    An existing table is merged with the incoming rows by ``sample_id`` (the
    highest revision wins) and written as the table's next version.
    """
    table = table or new_run_dir(spark, "current-samples")
    updates = read_table(spark, tables_dir, GRADED_SAMPLES)
    current = read_version(spark, table)
    merged = smp.latest_samples(updates) if current is None else smp.merge_latest(current, updates)
    return as_instants(write_version(merged, table), "measured_at", "received_at")


def clamp_negative_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = smp.current_samples(spark, tables_dir, ("sample_id", "revision", "x"))
    return smp.clamp_negative_features(current)


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return smp.label_distribution(examples(spark, tables_dir))


def feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return smp.feature_summary(examples(spark, tables_dir))


def feature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return smp.feature_quantiles(examples(spark, tables_dir))


def fit_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The naive Bayes model as a table: one row per label in training."""
    return table_model_set(spark, tables_dir, (NAIVE_BAYES,))[NAIVE_BAYES].params(spark)


def fit_logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = table_model_set(spark, tables_dir, (LOGISTIC_REGRESSION,))[LOGISTIC_REGRESSION]
    return clf.logistic_weights(spark, model)


def fit_decision_tree(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The fitted tree as a node table (node id, depth, split, prediction)."""
    model = table_model_set(spark, tables_dir, (DECISION_TREE,))[DECISION_TREE]
    path = work or new_run_dir(spark, "decision-tree")
    save_model(spark, DECISION_TREE, model, path)
    return clf.tree_nodes(spark, path)


def fit_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = table_model_set(spark, tables_dir, (RANDOM_FOREST,))[RANDOM_FOREST]
    return clf.forest_trees(spark, model)


def train_and_validate_table(
    spark: SparkSession, tables_dir: str, store_root: str | None = None
) -> DataFrame:
    """Fit the four models on the train split, write the model store and
    report holdout accuracy."""
    store_root = store_root or new_run_dir(spark, "store")
    table_model_set(spark, tables_dir).write_store(spark, store_root)
    report = compare_models(spark, tables_dir)
    return spark.createDataFrame(report.collect(), report.schema)


def persist_model(
    spark: SparkSession, tables_dir: str, kind: str, root: str | None = None
) -> DataFrame:
    """Save one fitted model under ``root``, save again (replacing the first
    copy), load it with a fresh reader and predict the holdout with both."""
    root = root or new_run_dir(spark, "store")
    model_set = table_model_set(spark, tables_dir, (kind,))
    path = model_path(root, kind)
    save_model(spark, kind, model_set[kind], path)
    save_model(spark, kind, model_set[kind], path)
    loaded = load_for_prediction(spark, kind, root)
    holdout = holdout_examples(spark, tables_dir)
    before = score_with(spark, model_set, holdout, kinds=(kind,))
    after = predict_kind(spark, kind, loaded, before, "after")
    return after.select(
        "sample_id", "label", F.col(prediction_column(kind)).alias("before"), "after"
    )


def persist_logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return persist_model(spark, tables_dir, LOGISTIC_REGRESSION)


def persist_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return persist_model(spark, tables_dir, NAIVE_BAYES)


def persist_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return persist_model(spark, tables_dir, DECISION_TREE)


def persist_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return persist_model(spark, tables_dir, RANDOM_FOREST)


def replace_store(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the four table-trained models into ``root``, replacing only the
    model folders, and confirm each loads."""
    root = root or new_run_dir(spark, "store")
    return replace_model_store(spark, table_model_set(spark, tables_dir).models, root)


def describe_store(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Train the table models into a store and list what it holds."""
    root = root or new_run_dir(spark, "store")
    table_model_set(spark, tables_dir).write_store(spark, root)
    return describe_model_store(spark, root)


def predict_by_model_type(
    spark: SparkSession, tables_dir: str, model_type: int = 1, root: str | None = None
) -> DataFrame:
    """Load the model a type number selects from a store and predict the holdout."""
    if root is None:
        root = new_run_dir(spark, "store")
        table_model_set(spark, tables_dir).write_store(spark, root)
    kind = kind_for_type(model_type)
    model = load_for_prediction(spark, kind, root)
    scored = predict_kind(spark, kind, model, holdout_examples(spark, tables_dir))
    return scored.select("sample_id", F.lit(kind).alias("model"), "label", "prediction")


def accuracy_by_lab_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes holdout accuracy per cleaned lab and calendar month."""
    model = table_model_set(spark, tables_dir, (NAIVE_BAYES,))[NAIVE_BAYES]
    current = smp.current_samples(
        spark, tables_dir, ("sample_id", "revision", "lab", "measured_at", "x", "grade")
    )
    holdout = current.where(smp.usable(current) & (smp.split_of(F.col("sample_id")) == smp.HOLDOUT))
    scored = model.transform(
        holdout.select(
            F.lower(F.trim(F.col("lab"))).alias("lab"),
            F.trunc(F.col("measured_at"), "month").cast("date").alias("month"),
            (F.col("grade") - F.lit(LABEL_OFFSET)).cast("double").alias("label"),
            F.col("x").alias("features"),
        )
    )
    return (
        scored.groupBy("lab", "month")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
        )
        .withColumn("accuracy", F.col("correct") / F.col("n"))
    )


def score_unlabelled_samples(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Predict a grade for every current sample without one and write the
    predictions as a table, replacing the previous one."""
    out = out or new_run_dir(spark, "unlabelled-predictions")
    model = table_model_set(spark, tables_dir, (NAIVE_BAYES,))[NAIVE_BAYES]
    current = smp.current_samples(spark, tables_dir, ("sample_id", "revision", "lab", "x", "grade"))
    unlabelled = current.where(F.col("grade").isNull())
    scored = predict_usable(spark, NAIVE_BAYES, model, unlabelled, DEFAULT_WIDTH, "x")
    scale = F.broadcast(read_table(spark, tables_dir, GRADE_SCALE))  # fixed ten rows
    result = (
        scored.select(
            "sample_id", "revision", "lab",
            (F.col("prediction") + F.lit(LABEL_OFFSET)).cast("int").alias("predicted_grade"),
        )
        .join(scale.withColumnRenamed("grade", "predicted_grade"), "predicted_grade", "left")
        .select("sample_id", "revision", "lab", "predicted_grade", "title")
    )
    result.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)

