"""Tables that are updated by writing a new version beside the old ones.

Each version is a complete Parquet folder under the table's own.  A version
counts once its write has ended, so a stopped write leaves the one before in
place, and whoever is reading an older version isn't disturbed.  Old versions
are never removed here; delete them when no reader needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradeflow.session import list_children, path_exists

PREFIX = "version-"


def _versions(spark: SparkSession, table: str) -> list[int]:
    names = list_children(spark, table)
    return sorted(int(n.removeprefix(PREFIX)) for n in names if n.startswith(PREFIX))


def _folder(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/{PREFIX}{version}"


def read_version(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest complete version of ``table``, or None before the first."""
    for version in reversed(_versions(spark, table)):
        if path_exists(spark, f"{_folder(table, version)}/_SUCCESS"):
            return spark.read.parquet(_folder(table, version))
    return None


def write_version(rows: DataFrame, table: str) -> DataFrame:
    """Write ``rows``, which may come from an older version, as the newest one."""
    spark = rows.sparkSession
    target = _folder(table, max(_versions(spark, table), default=0) + 1)
    rows.write.parquet(target)
    return spark.read.parquet(target)
