"""Ingest operators: from delivered lines to labelled records and audits.

The input is a *Lines* frame (see :mod:`gradeflow.sources.landing`) with one
row per distinct line.  Lines holding two adjacent double quotes are dropped
(the header rule); the kept ones are split at ``;`` and read as
``m1;...;md;grade``.

Scale notes: parsing is a narrow projection (no shuffle).  Per-file reports
pre-aggregate on the map side, so a file holding a large share of the lines
costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeflow.functions.parsing import (
    DEFAULT_WIDTH,
    bad_line_reason,
    feature_part,
    grade_part,
    has_header_marker,
    label_of_grade,
    parse_all,
    split_fields,
)


def kept_lines(lines: DataFrame) -> DataFrame:
    """Lines without the ``""`` marker, wherever it appears in the line."""
    return lines.where(~has_header_marker(F.col("value")))


def drop_header_lines(lines: DataFrame) -> DataFrame:
    return kept_lines(lines).select("line_id", "file_id", "value")


def _add_fields(df: DataFrame) -> DataFrame:
    return df.withColumn("fields", split_fields(F.col("value"))).withColumn(
        "n_fields", F.size("fields")
    )


def with_fields(lines: DataFrame) -> DataFrame:
    """Kept lines plus ``fields`` and ``n_fields``."""
    return _add_fields(kept_lines(lines))


def split_line_fields(lines: DataFrame) -> DataFrame:
    return with_fields(lines).select("line_id", "fields", "n_fields")


def parse_columns(df: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add the parse of ``value``: ``label``, ``x``, ``reason`` and friends.

    ``reason`` is null for a good record and otherwise the first of
    no_fields, bad_number, wrong_width, bad_grade that applies.  Each field is
    parsed once; label and features are read from the same parsed array.
    """
    parsed = _add_fields(df).withColumn("values", parse_all(F.col("fields")))
    values = F.col("values")
    features = feature_part(values)
    return parsed.select(
        *df.columns,
        "fields",
        "n_fields",
        F.when(F.col("n_fields") >= 1, F.element_at("fields", -1)).alias("grade_text"),
        label_of_grade(grade_part(values)).alias("label"),
        F.greatest(F.col("n_fields") - 1, F.lit(0)).alias("n_features"),
        F.when(
            (F.col("n_fields") >= 1) & ~F.exists(features, lambda v: v.isNull()), features
        ).alias("x"),
        bad_line_reason(values, width).alias("reason"),
    )


def classify_lines(lines: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Kept lines with their parse (see :func:`parse_columns`)."""
    return parse_columns(kept_lines(lines), width)


def extract_label(lines: DataFrame) -> DataFrame:
    return classify_lines(lines).select("line_id", "grade_text", "label")


def extract_features(lines: DataFrame) -> DataFrame:
    return classify_lines(lines).select(
        "line_id", F.col("n_features").cast("int").alias("n_features"), "x"
    )


RECORD_COLUMNS = ("line_id", "file_id", "line_no", "label", "x")


def _records(classified: DataFrame) -> DataFrame:
    return classified.select(
        "line_id", "file_id", "line_no",
        F.col("label").cast("double").alias("label"),
        F.col("x").cast("array<double>").alias("x"),
    )


def parse_graded_lines(lines: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Strict parse: labelled records, or a failed job naming a bad line.

    The check is a filter whose predicate raises on a bad line, so it runs on
    every kept line whatever columns a later step reads, and it raises in any
    SQL mode.  Schema: ``line_id, file_id, line_no, label double,
    x array<double>``.
    """
    classified = classify_lines(lines, width)
    message = F.format_string(
        "bad line %s (file %s, line %s): %s: %s",
        F.col("line_id"), F.col("file_id"), F.col("line_no"), F.col("reason"),
        F.substring(F.col("value"), 1, 200),
    )
    # Filters can't pass a generator, so each line is parsed once, not once per use.
    once = classified.select(F.inline(F.array(F.struct(*classified.columns))))
    checked = once.where(
        F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(message))
    )
    return _records(checked)


def good_records(classified: DataFrame) -> DataFrame:
    return _records(classified.where(F.col("reason").isNull()))


def quarantined(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "line_id", "file_id", "line_no", "value", "reason"
    )


def quarantine_bad_lines(
    lines: DataFrame, records_path: str, quarantine_path: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Write good records and bad lines (with a reason) to two tables.

    The classified lines are persisted once and both tables are written from
    them, so the source is deduplicated and parsed only once.  Returns the
    quarantine table as written.
    """
    classified = classify_lines(lines, width).persist()
    try:
        good_records(classified).write.mode("overwrite").parquet(records_path)
        quarantined(classified).write.mode("overwrite").parquet(quarantine_path)
    finally:
        classified.unpersist()
    spark = lines.sparkSession
    return spark.read.parquet(quarantine_path)


def count_samples(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Kept lines per delivered file (0 for files without any).

    ``lines`` may hold replayed copies: only ``(file_id, line_id)`` of kept
    lines is deduplicated before counting.
    """
    counts = (
        kept_lines(lines).select("file_id", "line_id").distinct()
        .groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    )
    return files.select("file_id", "path").join(counts, "file_id", "left").select(
        "file_id", "path", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def check_row_width(lines: DataFrame, expected_fields: int = DEFAULT_WIDTH + 1) -> DataFrame:
    """Field-count range per file over kept, non-empty lines (replays once)."""
    per_file = (
        with_fields(lines)
        .where(F.col("n_fields") >= 1)
        .select("file_id", "line_id", "n_fields")
        .distinct()
        .groupBy("file_id")
        .agg(
            F.min("n_fields").alias("min_fields"),
            F.max("n_fields").alias("max_fields"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("n_fields") != expected_fields).alias("odd_rows"),
        )
    )
    return per_file.select(
        "file_id",
        F.col("min_fields").cast("int"),
        F.col("max_fields").cast("int"),
        "rows",
        (F.col("min_fields") != F.col("max_fields")).alias("ragged"),
        "odd_rows",
    )


def preview_records(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` kept lines with the smallest ``line_no`` of each file, parsed.

    ``lines`` must be distinct (see :func:`gradeflow.sources.landing.distinct_lines`,
    whose map-side combine keeps even a line copied millions of times to one
    row per task).  ``row_number() <= n`` is planned as a partial per-task
    group limit before the shuffle, so even the largest file sends only ``n``
    rows per task.
    """
    order = Window.partitionBy("file_id").orderBy("line_no", "line_id")
    firsts = (
        kept_lines(lines)
        .withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") <= n)
        .drop("_rank")
    )
    return classify_lines(firsts).select("file_id", "line_no", "value", "label", "x")


def ingest_audit_by_file(
    lines: DataFrame,
    files: DataFrame,
    width: int = DEFAULT_WIDTH,
    late_after: str = "24 hours",
) -> DataFrame:
    """Per file: every line accounted for as dropped, parsed or bad.

    ``lines`` may hold replayed copies; each line is classified on the map
    side and only its id, file, arrival time and status are deduplicated.

    ``late`` counts lines received more than ``late_after`` after the file's
    ``delivered_at``; ``matches`` compares parsed records with the sender's
    declared row count.
    """
    status = parse_columns(lines.select("line_id", "file_id", "received_at", "value"), width).select(
        "line_id",
        "file_id",
        "received_at",
        F.when(has_header_marker(F.col("value")), "dropped")
        .when(F.col("reason").isNull(), "parsed")
        .otherwise("bad")
        .alias("status"),
    ).distinct()
    catalogue = files.select("file_id", "lab", "role", "delivered_at", "declared_rows")
    per_file = (
        status.join(catalogue.select("file_id", "delivered_at"), "file_id", "left")
        .groupBy("file_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("status") == "dropped").alias("dropped"),
            F.count_if(F.col("status") == "parsed").alias("parsed"),
            F.count_if(F.col("status") == "bad").alias("bad"),
            F.count_if(
                F.col("received_at") > F.col("delivered_at") + F.expr(f"INTERVAL {late_after}")
            ).alias("late"),
        )
    )
    return catalogue.join(per_file, "file_id", "left").select(
        "file_id",
        "lab",
        "role",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("dropped", F.lit(0)).cast("bigint").alias("dropped"),
        F.coalesce("parsed", F.lit(0)).cast("bigint").alias("parsed"),
        F.coalesce("bad", F.lit(0)).cast("bigint").alias("bad"),
        F.coalesce("late", F.lit(0)).cast("bigint").alias("late"),
        "declared_rows",
        F.when(
            F.col("declared_rows").isNotNull(),
            F.coalesce("parsed", F.lit(0)) == F.col("declared_rows"),
        ).alias("matches"),
    )
