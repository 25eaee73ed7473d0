"""Reading the landing tables by name from a tables folder.

Every table is one Parquet dataset named ``<name>.parquet`` inside a folder of
tables.  Reads are lazy, so Catalyst prunes columns and pushes filters into the
Parquet scan of whichever job uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SAMPLE_LINES = "sample_lines"
SAMPLE_FILES = "sample_files"
GRADED_SAMPLES = "graded_samples"
JOB_REQUESTS = "job_requests"
GRADE_SCALE = "grade_scale"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
