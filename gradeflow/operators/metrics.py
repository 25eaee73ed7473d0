"""Classification metrics over scored rows.

A *Scored* frame has a ``label`` and one or more prediction columns.  Every
metric is a hash aggregate with map-side combine; per-class figures are
derived from the confusion counts, which have at most ``NUM_CLASSES ** 2``
rows.  Comparing several models reads the scored rows once: all prediction
columns sit side by side and one aggregate counts them all.

"Accuracy" is the share of rows predicted correctly; it equals micro-averaged
precision, recall and F1, not the support-weighted F1.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ratio(num, den):
    return F.when(den > 0, num / den)


def confusion_counts(scored: DataFrame, prediction_col: str = "prediction") -> DataFrame:
    return scored.groupBy(
        F.col("label").cast("double").alias("label"),
        F.col(prediction_col).cast("double").alias("prediction"),
    ).agg(F.count(F.lit(1)).alias("n"))


def accuracy(scored: DataFrame, prediction_col: str = "prediction") -> DataFrame:
    """One row: ``n``, ``correct``, ``accuracy`` (null when ``n`` is 0)."""
    counts = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(prediction_col) == F.col("label")).alias("correct"),
    )
    return counts.select("n", "correct", _ratio(F.col("correct"), F.col("n")).alias("accuracy"))


def per_class_metrics(scored: DataFrame, prediction_col: str = "prediction") -> DataFrame:
    """Support, predictions, true positives, precision, recall and F1 per label.

    A ratio with a zero denominator is 0.0.
    """
    conf = confusion_counts(scored, prediction_col)
    # Each (label, prediction, n) cell counts toward its label's support and
    # true positives and toward its prediction's predicted total: explode the
    # two roles and sum, with no join.
    n, hit = F.col("n"), F.col("label") == F.col("prediction")
    roles = F.array(
        F.struct(F.col("label").alias("class"), n.alias("support"), F.lit(0).cast("bigint").alias("predicted"),
                 F.when(hit, n).otherwise(F.lit(0)).cast("bigint").alias("true_positive")),
        F.struct(F.col("prediction").alias("class"), F.lit(0).cast("bigint").alias("support"),
                 n.alias("predicted"), F.lit(0).cast("bigint").alias("true_positive")),
    )
    joined = (
        conf.select(F.inline(roles))
        .groupBy(F.col("class").alias("label"))
        .agg(
            F.sum("support").cast("bigint").alias("support"),
            F.sum("predicted").cast("bigint").alias("predicted"),
            F.sum("true_positive").cast("bigint").alias("true_positive"),
        )
    )
    precision = F.when(F.col("predicted") > 0, F.col("true_positive") / F.col("predicted")).otherwise(0.0)
    recall = F.when(F.col("support") > 0, F.col("true_positive") / F.col("support")).otherwise(0.0)
    with_pr = joined.withColumn("precision", precision).withColumn("recall", recall)
    p, r = F.col("precision"), F.col("recall")
    return with_pr.withColumn("f1", F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(0.0))


def multiclass_summary(scored: DataFrame, prediction_col: str = "prediction") -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1, one row."""
    pcm = per_class_metrics(scored, prediction_col)
    totals = pcm.agg(
        F.sum("support").alias("n"),
        F.sum("true_positive").alias("tp"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    n = F.col("n")
    return totals.select(
        F.coalesce(n, F.lit(0)).cast("bigint").alias("n"),
        _ratio(F.col("tp"), n).alias("accuracy"),
        _ratio(F.col("wp"), n).alias("weighted_precision"),
        _ratio(F.col("wr"), n).alias("weighted_recall"),
        _ratio(F.col("wf"), n).alias("weighted_f1"),
    )


def compare_models(scored: DataFrame, prediction_cols: dict[str, str]) -> DataFrame:
    """One row per model: ``model, n, correct, accuracy``.

    ``prediction_cols`` maps a model name to its prediction column in
    ``scored``; all models are counted in a single aggregate.
    """
    names = list(prediction_cols)
    aggs = [F.count(F.lit(1)).alias("n")] + [
        F.count_if(F.col(col) == F.col("label")).alias(f"correct_{i}")
        for i, col in enumerate(prediction_cols.values())
    ]
    one_row = scored.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("model"), F.col("n").alias("n"), F.col(f"correct_{i}").alias("correct"))
            for i, name in enumerate(names)
        ]
    )
    report = one_row.select(F.inline(rows))
    return report.select(
        "model", "n", "correct", _ratio(F.col("correct"), F.col("n")).alias("accuracy")
    )


def select_best_model(report: DataFrame) -> DataFrame:
    """The report row with the highest accuracy; ties to the first model
    name; null accuracy loses."""
    return report.orderBy(F.col("accuracy").desc_nulls_last(), F.col("model").asc()).limit(1)


def model_agreement(scored: DataFrame, prediction_cols: dict[str, str]) -> DataFrame:
    """For each unordered pair of models: how many rows they predict alike and
    how many both predict correctly, counted in a single aggregate."""
    names = sorted(prediction_cols)
    pairs = list(combinations(names, 2))
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, (a, b) in enumerate(pairs):
        pa, pb = F.col(prediction_cols[a]), F.col(prediction_cols[b])
        aggs.append(F.count_if(pa == pb).alias(f"agree_{i}"))
        aggs.append(F.count_if((pa == pb) & (pa == F.col("label"))).alias(f"right_{i}"))
    one_row = scored.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(a).alias("model_a"),
                F.lit(b).alias("model_b"),
                F.col("n").alias("n"),
                F.col(f"agree_{i}").alias("agree"),
                F.col(f"right_{i}").alias("both_right"),
            )
            for i, (a, b) in enumerate(pairs)
        ]
    )
    return one_row.select(F.inline(rows))
