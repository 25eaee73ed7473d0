"""Tables updated by versions: repeated updates and stopped writes."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gradeflow.operators.classifiers import bounded_rows
from gradeflow.plans import table_jobs
from gradeflow.sources.versions import read_version, write_version


def test_a_stopped_write_leaves_the_version_before(spark, scratch):
    table = f"{scratch}/table"
    assert read_version(spark, table) is None
    write_version(spark.range(3), table)
    broken = read_version(spark, table).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(PySparkException):
        write_version(broken, table)
    os.makedirs(f"{table}/version-7")  # a write that never ended
    assert read_version(spark, table).count() == 3
    assert write_version(read_version(spark, table).where("id > 0"), table).count() == 2
    assert read_version(spark, table).count() == 2


@pytest.mark.parametrize("update", [table_jobs.upsert_latest_samples])
def test_updating_a_table_again_changes_nothing(spark, tiny_tables, scratch, update):
    first = update(spark, tiny_tables, f"{scratch}/table")
    again = update(spark, tiny_tables, f"{scratch}/table")
    keep = [c for c in first.columns if c != "x"]
    assert first.count() == again.count() > 0
    assert first.select(keep).exceptAll(again.select(keep)).isEmpty()


def test_bounded_rows(spark):
    rows = spark.range(20_000).select(
        F.col("id").cast("double").alias("label"), F.array(F.col("id") * 0.5).alias("features"))
    assert bounded_rows(rows, 20_000, 20_000).count() == 20_000
    assert abs(bounded_rows(rows, 20_000, 5_000).count() - 5_000) < 400
