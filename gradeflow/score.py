"""Command that scores text files with a stored model and prints its accuracy."""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from gradeflow.plans.file_jobs import score_files

USAGE = """usage: python -m gradeflow.score MODEL_TYPE STORE_ROOT TEST_PATH
MODEL_TYPE: 0 logistic regression, 1 naive Bayes, 2 decision tree, any other integer random forest"""


def main(argv: list[str]) -> int:
    if len(argv) < 3:
        print(USAGE)
        return 2
    spark = SparkSession.builder.appName("gradeflow-score").getOrCreate()
    score_files(spark, *argv[:3]).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
