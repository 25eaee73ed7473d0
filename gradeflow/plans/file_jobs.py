"""The trainer and the scorer on real text files.

A path is read as it stands: one file, a folder with all files under it, or a
pattern.  No table of delivered files is needed.  :mod:`gradeflow.train` and
:mod:`gradeflow.score` run these jobs from the command line.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from gradeflow.functions.parsing import DEFAULT_WIDTH
from gradeflow.plans.modeling import fit_model_set
from gradeflow.plans.text_jobs import persisted_records, score_records, store_and_report, stored_kind
from gradeflow.sources.landing import lines_from_text_files


def train_on_files(
    spark: SparkSession, train_path: str, validation_path: str, store_root: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Fit the four models on text files, replace the store's model folders and
    report ``model, n, correct, accuracy`` on the validation files.

    A bad line in either set fails the job before anything is written.
    """
    with ExitStack() as held:
        train = persisted_records(lines_from_text_files(spark, train_path), width)
        held.callback(train.unpersist)
        validation = persisted_records(lines_from_text_files(spark, validation_path), width)
        held.callback(validation.unpersist)
        return store_and_report(spark, fit_model_set(train, width), validation, store_root)


def score_files(
    spark: SparkSession, model_type: str, store_root: str, test_path: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Score labelled text files with the stored model that ``model_type``
    selects: one row ``model, n, correct, accuracy``."""
    kind = stored_kind(spark, model_type, store_root)
    return score_records(spark, kind, store_root, persisted_records(lines_from_text_files(spark, test_path), width))
