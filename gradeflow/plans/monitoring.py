"""Monitoring reports over deliveries and samples.

* :func:`late_lines_by_lab` -- how much of each lab's delivery arrives late.
* :func:`feature_drift_by_lab_month` -- how far each lab's measures move from
  the training data month by month, the input side of accuracy drift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.functions.parsing import DEFAULT_WIDTH
from gradeflow.functions.times import micros_since_epoch
from gradeflow.operators import samples as smp
from gradeflow.sources.landing import delivered_files, raw_lines

LATE_AFTER = "24 hours"


def late_lines(lines: DataFrame, files: DataFrame, late_after: str = LATE_AFTER) -> DataFrame:
    """Per lab: files, distinct lines, lines received more than ``late_after``
    after their file's delivery, their share, and the longest delay in hours.

    Copies of a line are identical, so only ``(line_id, file_id,
    received_at)`` is deduplicated; the file catalogue side is one row per
    file.
    """
    distinct = lines.select("line_id", "file_id", "received_at").distinct()
    catalogue = files.select("file_id", "lab", "delivered_at")
    delay_hours = (
        micros_since_epoch(F.col("received_at")) - micros_since_epoch(F.col("delivered_at"))
    ) / F.lit(3_600_000_000)
    joined = distinct.join(catalogue, "file_id")
    per_lab = joined.groupBy("lab").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(
            F.col("received_at") > F.col("delivered_at") + F.expr(f"INTERVAL {late_after}")
        ).alias("late_lines"),
        F.max(delay_hours).alias("max_delay_hours"),
    )
    file_counts = catalogue.groupBy("lab").agg(F.count(F.lit(1)).alias("files"))
    return file_counts.join(per_lab, "lab", "left").select(
        "lab",
        F.col("files").cast("bigint").alias("files"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("late_lines", F.lit(0)).cast("bigint").alias("late_lines"),
        F.when(F.col("lines") > 0, F.col("late_lines") / F.col("lines")).alias("late_share"),
        "max_delay_hours",
    )


def late_lines_by_lab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_lines(raw_lines(spark, tables_dir), delivered_files(spark, tables_dir))


def feature_drift(current: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Per cleaned lab, month of measurement and feature: the mean of usable
    samples next to the train split's mean, and the difference in train
    standard deviations.

    One grouped aggregate computes every feature's mean per group; the train
    split's statistics are one aggregate row of ``2 * width`` numbers, used
    as literals.
    """
    usable = current.where(smp.usable(current, width))
    keyed = usable.select(
        F.lower(F.trim(F.col("lab"))).alias("lab"),
        F.trunc(F.col("measured_at"), "month").cast("date").alias("month"),
        smp.split_of(F.col("sample_id")).alias("split"),
        "x",
    )
    means = keyed.groupBy("lab", "month").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(F.col("x")[j]).alias(f"mean_{j}") for j in range(width)],
    )
    stats = keyed.where(F.col("split") == smp.TRAIN).agg(
        *[F.avg(F.col("x")[j]).alias(f"train_mean_{j}") for j in range(width)],
        *[F.stddev_samp(F.col("x")[j]).alias(f"train_sd_{j}") for j in range(width)],
    ).first()
    rows = F.array(*[
        F.struct(
            F.lit(j).alias("feature"),
            F.col(f"mean_{j}").alias("mean"),
            F.lit(stats[f"train_mean_{j}"]).cast("double").alias("train_mean"),
            F.lit(stats[f"train_sd_{j}"]).cast("double").alias("train_sd"),
        )
        for j in range(width)
    ])
    long = means.select("lab", "month", "n", F.inline(rows))
    return long.select(
        "lab", "month", F.col("feature").cast("int").alias("feature"), "n", "mean", "train_mean",
        F.when(F.col("train_sd") > 0, (F.col("mean") - F.col("train_mean")) / F.col("train_sd"))
        .alias("shift"),
    )


def feature_drift_by_lab_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ("sample_id", "revision", "lab", "measured_at", "x", "grade")
    return feature_drift(smp.current_samples(spark, tables_dir, columns))
