"""Ingest jobs over the landing tables: line-level views, parsing and audits.

Each function takes the session and the folder holding the tables (and, for
jobs that write tables, optional output locations) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.functions.parsing import DEFAULT_WIDTH, record_text
from gradeflow.operators import curation, ingest
from gradeflow.plans.text_jobs import MASTER_TRAINING_FILE
from gradeflow.session import new_run_dir
from gradeflow.sources import landing
from gradeflow.sources.text_files import write_text_files


def scan_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.scan_text_lines(spark, tables_dir)


def drop_header_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.drop_header_lines(landing.landed_lines(spark, tables_dir))


def split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.split_line_fields(landing.landed_lines(spark, tables_dir))


def extract_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.extract_label(landing.landed_lines(spark, tables_dir))


def extract_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.extract_features(landing.landed_lines(spark, tables_dir))


def parse_graded_lines(
    spark: SparkSession, tables_dir: str, path: str = MASTER_TRAINING_FILE,
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Strict parse of the files one path names (the master training file by
    default); the job fails on the first bad line it meets."""
    return ingest.parse_graded_lines(landing.lines_for_path(spark, tables_dir, path), width)


def quarantine_bad_lines(
    spark: SparkSession, tables_dir: str, records: str | None = None,
    quarantine: str | None = None, width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Good records to one table, bad lines with a reason to another; returns
    the quarantine table."""
    run = new_run_dir(spark, "quarantine")
    return ingest.quarantine_bad_lines(
        landing.landed_lines(spark, tables_dir),
        records or f"{run}/records",
        quarantine or f"{run}/quarantine",
        width,
    )


def count_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.count_samples(
        landing.raw_lines(spark, tables_dir), landing.delivered_files(spark, tables_dir)
    )


def check_row_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.check_row_width(landing.raw_lines(spark, tables_dir))


def preview_records(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return ingest.preview_records(landing.landed_lines(spark, tables_dir), n)


def ingest_audit_by_file(
    spark: SparkSession, tables_dir: str, out: str | None = None, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Per-file line accounting, written as a table at ``out``."""
    out = out or new_run_dir(spark, "ingest-audit")
    audit = ingest.ingest_audit_by_file(
        landing.raw_lines(spark, tables_dir), landing.delivered_files(spark, tables_dir), width
    )
    audit.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def mend_delivered_files(
    spark: SparkSession, tables_dir: str, folder: str | None = None, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Write every delivered file anew under ``folder``, with its good and mended
    records only, so that one bad line no longer fails a training run.

    Returns the bad lines: whether each was mended, and why not.
    """
    run = new_run_dir(spark, "mended-lines")
    curation.mend_lines(landing.landed_lines(spark, tables_dir), width).write.parquet(run)
    lines = spark.read.parquet(run)
    files = landing.delivered_files(spark, tables_dir).select("file_id", "path").distinct()
    records = lines.where("reason is null").join(files, "file_id")
    write_text_files(
        records.select("path", "line_no", record_text(F.col("label"), F.col("x")).alias("value")),
        files, folder or new_run_dir(spark, "mended-files"),
    )
    return lines.where("was_bad").select(
        "line_id", "file_id", "line_no", F.col("reason").isNull().alias("mended"), "reason", "label", "x")


def build_training_set(
    spark: SparkSession, tables_dir: str, folder: str | None = None, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Merge all training files into one set and write it as text to ``folder``,
    in place of an earlier set; the trainer takes that folder as its training path.

    Every record is there once, and none that a validation or test file also holds.
    """
    run = new_run_dir(spark, "training-set")
    curation.merge_training_records(
        landing.landed_lines(spark, tables_dir), landing.delivered_files(spark, tables_dir), width
    ).write.parquet(run)
    merged = spark.read.parquet(run)
    merged.select(record_text(F.col("label"), F.col("x")).alias("value")).write.mode("overwrite").text(
        folder or new_run_dir(spark, "training-files"))
    return merged
