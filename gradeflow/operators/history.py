"""Which revision of a sample was known when.

Corrections arrive long after a sample's first delivery, so a model trained at a past
moment saw other rows than one trained today.  :func:`known_revisions` gives every
revision the months in which it was the latest known one; the training set of any
month, or of all months at once, is then a filter on two whole numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeflow.functions.parsing import DEFAULT_WIDTH, LABEL_OFFSET
from gradeflow.operators.naive_bayes import NaiveBayesModel, class_statistics, model_from_statistics
from gradeflow.operators.samples import usable


def month_number(time: Column) -> Column:
    """Calendar months since year 0, as a whole number."""
    return F.year(time) * 12 + F.month(time) - 1


def month_date(number: Column) -> Column:
    """First day of a month by its number."""
    return F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))


def known_revisions(samples: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Usable revisions as ``sample_id, label, features, month, known_from, known_until, current``.

    A revision is known in a month if it was measured and received before the month
    began, and gives way once a higher one is known: it belongs to the training sets of
    the months from ``known_from`` up to, but not including, ``known_until`` (null: no
    end).  ``month`` is that of the measurement; ``current`` marks the highest revision
    of all.  Revisions that never were the latest known one are left out, and so are
    replayed rows.  A revision that can't be used still ends the one before it.
    """
    higher = Window.partitionBy("sample_id").orderBy(F.col("revision").desc())
    known = F.greatest(month_number(F.col("measured_at")), month_number(F.col("received_at"))) + 1
    placed = samples.select("sample_id", "revision", "grade", "x", month_number(F.col("measured_at")).alias("month"), known.alias("known_from")).select(
        "*", F.min("known_from").over(higher.rowsBetween(Window.unboundedPreceding, -1)).alias("known_until"),
        (F.row_number().over(higher) == 1).alias("current"))
    return placed.where(usable(placed, width) & (F.col("known_until").isNull() | (F.col("known_from") < F.col("known_until")))).select(
        "sample_id", (F.col("grade") - LABEL_OFFSET).cast("double").alias("label"), F.col("x").alias("features"),
        "month", "known_from", "known_until", "current")


def known_in(month: int) -> Column:
    """Whether a revision was the latest known one when ``month`` began."""
    return (F.col("known_from") <= month) & (F.col("known_until").isNull() | (F.col("known_until") > month))


def naive_bayes_by_month(known: DataFrame, months: list[int], width: int = DEFAULT_WIDTH) -> dict[int, NaiveBayesModel]:
    """The naive Bayes model of each month's training set, from one pass over the revisions.

    Revisions with the same label and the same span of months are summed up by Spark;
    a month's statistics are the sums of the spans that cover it.  No sum is ever taken
    back, so nothing is lost to rounding.
    """
    spans = class_statistics(known, width, more=("known_from", "known_until")).collect()
    models = {}
    for month in months:
        totals: dict[float, list] = {}
        for row in spans:
            if row["known_from"] <= month and (row["known_until"] is None or row["known_until"] > month):
                values = [row["n"], *(row[f"s_{j}"] for j in range(width))]
                before = totals.get(row["label"], [0] * (width + 1))
                totals[row["label"]] = [a + b for a, b in zip(before, values)]
        models[month] = model_from_statistics([(label, t[0], t[1:]) for label, t in sorted(totals.items())], width)
    return models
