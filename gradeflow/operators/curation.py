"""Make delivered lines fit for training: mend what can be mended, and merge
training files into one set without copies or leaks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.functions.parsing import (
    DEFAULT_WIDTH,
    bad_line_reason,
    feature_part,
    grade_part,
    label_of_grade,
    mend_number,
    split_fields,
    strip_byte_order_mark,
)
from gradeflow.operators.ingest import classify_lines


def mend_lines(lines: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Kept lines, read again with common faults mended.

    A byte order mark, decimal commas and NaN in other letter cases are mended; good
    lines read as before.  ``was_bad`` tells which lines the strict parse refuses,
    ``reason`` why a line is still bad; ``label`` and ``x`` are null for those.
    """
    read = classify_lines(lines, width).select(
        "line_id", "file_id", "line_no", F.col("reason").isNotNull().alias("was_bad"),
        F.transform(split_fields(strip_byte_order_mark(F.col("value"))), mend_number).alias("values"),
    )
    values = F.col("values")
    judged = read.withColumn("reason", bad_line_reason(values, width))
    good = F.col("reason").isNull()
    return judged.select(
        "line_id", "file_id", "line_no", "was_bad", "reason",
        F.when(good, label_of_grade(grade_part(values))).alias("label"),
        F.when(good, feature_part(values)).alias("x"),
    )


def merge_training_records(lines: DataFrame, files: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Good records of all training files, each once, without those that a
    validation or test file also holds.

    Records are equal if their label and measures are equal as numbers (NaN equals
    NaN, -0.0 equals 0.0).  The one received first stays; ``copies`` counts all in
    training files.  ``lines`` must be distinct.  One aggregation finds copies and
    leaks together, and combines copies before the shuffle, so a record repeated
    millions of times is one row per task.
    """
    good = classify_lines(lines, width).where(F.col("reason").isNull())
    placed = good.select("line_id", "file_id", "received_at", "label", "x").join(
        files.select("file_id", "role", "lab").distinct(), "file_id")
    in_train = F.col("role") == "train"
    first = F.min(F.when(in_train, F.struct("received_at", "line_id", "file_id", "lab", "x")))
    merged = placed.groupBy("label", F.col("x").alias("measures")).agg(
        first.alias("first"), F.count_if(in_train).alias("copies"), F.count_if(~in_train).alias("elsewhere"))
    return merged.where("copies > 0 and elsewhere = 0").select(
        "first.line_id", "first.file_id", "first.lab", "label", "first.x", "copies")
