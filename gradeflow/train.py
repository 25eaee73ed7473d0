"""Command that trains the four models on text files and prints their accuracy."""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from gradeflow.plans.file_jobs import train_on_files

USAGE = "usage: python -m gradeflow.train TRAIN_PATH VALIDATION_PATH STORE_ROOT"


def main(argv: list[str]) -> int:
    if len(argv) < 3:
        print(USAGE)
        return 2
    spark = SparkSession.builder.appName("gradeflow-train").getOrCreate()
    train_on_files(spark, *argv[:3]).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
