"""Operators over the typed sample records.

``graded_samples`` holds revisions of each sample (corrections arrive later)
and exact replays.  The current state of a sample is its highest revision;
usable examples are current samples with a grade from 1 to 10 and exactly
``width`` finite-or-infinite, non-null, non-NaN measures.

Scale notes: the latest-revision merge is one hash aggregate keyed by
``sample_id`` with map-side combine; no sample has more than a few rows, so
the shuffle is balanced even when one lab holds a large share.  Feature
statistics are one-pass aggregates over all positions at once, with no
explode and a single output row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradeflow.functions.parsing import DEFAULT_WIDTH, LABEL_OFFSET, NUM_CLASSES
from gradeflow.functions.vectors import clamp_negative, usable_features
from gradeflow.sources.tables import GRADED_SAMPLES, read_table

SAMPLE_COLUMNS = ("sample_id", "revision", "lab", "measured_at", "received_at", "x", "grade")
TRAIN = "train"
HOLDOUT = "holdout"
# A sample belongs to the holdout split when its id is divisible by this.
HOLDOUT_MODULUS = 5


EXAMPLE_COLUMNS = ("sample_id", "revision", "x", "grade")


def latest_samples(samples: DataFrame, columns: tuple[str, ...] = SAMPLE_COLUMNS) -> DataFrame:
    """One row per ``sample_id``: the row with the highest revision.

    Rows equal in ``(sample_id, revision)`` are equal in every column, so
    replays collapse; arrival order does not matter.  Only ``columns`` are
    carried through the aggregate (column pruning does not reach through
    it), so a job that needs four columns reads four.
    """
    cols = [c for c in columns if c != "sample_id"]
    if "revision" not in cols:
        cols.insert(0, "revision")
    latest = samples.groupBy("sample_id").agg(
        F.max_by(F.struct(*cols), F.col("revision")).alias("_row")
    )
    return latest.select("sample_id", *[F.col(f"_row.{c}").alias(c) for c in cols])


def merge_latest(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge new rows into a current-samples table; a lower revision never
    replaces a higher one."""
    return latest_samples(
        current.select(*SAMPLE_COLUMNS).unionByName(updates.select(*SAMPLE_COLUMNS))
    )


def current_samples(
    spark: SparkSession, tables_dir: str, columns: tuple[str, ...] = SAMPLE_COLUMNS
) -> DataFrame:
    return latest_samples(read_table(spark, tables_dir, GRADED_SAMPLES), columns)


def split_of(sample_id) -> F.Column:
    return F.when(sample_id % HOLDOUT_MODULUS == 0, F.lit(HOLDOUT)).otherwise(F.lit(TRAIN))


def usable(current: DataFrame, width: int = DEFAULT_WIDTH) -> F.Column:
    return F.col("grade").between(1, NUM_CLASSES) & usable_features(F.col("x"), width)


def labeled_vectors(current: DataFrame, width: int = DEFAULT_WIDTH, *more: F.Column) -> DataFrame:
    """Usable current samples as ``sample_id, label, features, split`` and any columns asked for."""
    return current.where(usable(current, width)).select(
        "sample_id",
        (F.col("grade") - F.lit(LABEL_OFFSET)).cast("double").alias("label"),
        F.col("x").alias("features"),
        split_of(F.col("sample_id")).alias("split"),
        *more,
    )


def examples_from_table(spark: SparkSession, tables_dir: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    return labeled_vectors(current_samples(spark, tables_dir, EXAMPLE_COLUMNS), width)


def clamp_negative_features(current: DataFrame) -> DataFrame:
    return current.select("sample_id", clamp_negative(F.col("x")).alias("x"))


def label_distribution(examples: DataFrame, num_classes: int = NUM_CLASSES) -> DataFrame:
    """Examples per (split, label), with zero rows for absent labels."""
    spark = examples.sparkSession
    counts = examples.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(num_classes).select(
        F.explode(F.array(F.lit(TRAIN), F.lit(HOLDOUT))).alias("split"),
        F.col("id").cast("double").alias("label"),
    )
    filled = grid.join(counts, ["split", "label"], "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    )
    total = F.sum("n").over(Window.partitionBy("split"))
    return filled.select(
        "split", "label", "n", F.when(total > 0, F.col("n") / total).alias("share")
    )


def _unpivot_features(row_frame: DataFrame, width: int, fields: list[str]) -> DataFrame:
    """Turn one row with ``<field>_<j>`` columns into one row per feature."""
    structs = [
        F.struct(F.lit(j).alias("feature"), *[F.col(f"{f}_{j}").alias(f) for f in fields])
        for j in range(width)
    ]
    return row_frame.select(F.inline(F.array(*structs)))


def feature_summary(examples: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Count, min, max, mean, sample stddev and negatives of each feature."""
    aggs = []
    for j in range(width):
        v = F.col("features")[j]
        aggs += [
            F.count(v).alias(f"n_{j}"),
            F.min(v).alias(f"min_{j}"),
            F.max(v).alias(f"max_{j}"),
            F.avg(v).alias(f"mean_{j}"),
            F.stddev_samp(v).alias(f"stddev_{j}"),
            F.count_if(v < 0).alias(f"negatives_{j}"),
        ]
    one_row = examples.agg(*aggs)
    fields = ["n", "min", "max", "mean", "stddev", "negatives"]
    out = _unpivot_features(one_row, width, fields)
    return out.select(
        F.col("feature").cast("int"), "n", "min", "max", "mean",
        F.when(F.col("n") >= 2, F.col("stddev")).alias("stddev"), "negatives",
    )


DECILES = [round(0.1 * k, 1) for k in range(1, 10)]


def feature_quantiles(
    examples: DataFrame,
    width: int = DEFAULT_WIDTH,
    probabilities: list[float] = DECILES,
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles of each feature (Greenwald-Khanna sketches merged
    across tasks); relative rank error is ``1 / accuracy``."""
    aggs = [
        F.percentile_approx(F.col("features")[j], probabilities, accuracy).alias(f"deciles_{j}")
        for j in range(width)
    ]
    out = _unpivot_features(examples.agg(*aggs), width, ["deciles"])
    return out.select(F.col("feature").cast("int"), F.col("deciles").cast("array<double>"))
