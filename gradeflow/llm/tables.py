"""Helpers of the text jobs: written intermediate tables and sizes of inputs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.session import new_run_dir


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so neither a
    lost executor nor a second use of the table repeats the work behind it.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` if it reads one stored table, else a written copy, whose size is known."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return df if leaves.size() == 1 and leaves.head().nodeName().startswith("LogicalRelation") else keep(df, name)


def stored_bytes(df: DataFrame) -> int:
    """Size of ``df`` as the optimizer knows it (file sizes for a stored table)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def parts(df: DataFrame, mb: float) -> int:
    """How many parts of about ``mb`` megabytes the stored table makes."""
    return max(1, math.ceil(stored_bytes(df) / (mb * 1e6)))


def fold(column: str, folds: int):
    """Remainder of crc32 over the column's text: a split that depends on the key alone."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def numbered(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with a gapless number from 0 in the order of their partitions, and in the order within each.

    The rows are written once, so their numbers stay the same however often they are
    read.  Only the row count of each partition reaches Spark's driver.
    """
    placed = keep(rows.withColumn("_at", F.monotonically_increasing_id()), "numbered")
    part = F.shiftrightunsigned("_at", 33)
    starts, before = [], 0
    for number, count in placed.groupBy(part).count().orderBy(part).collect():
        starts.append((number, before - (number << 33)))
        before += count
    starts = rows.sparkSession.createDataFrame(starts, "_part long, _shift long")
    return (placed.join(F.broadcast(starts), part == F.col("_part"))
            .select(*rows.columns, (F.col("_at") + F.col("_shift")).alias(column)))
