"""Column expressions over feature arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradeflow.functions.parsing import DEFAULT_WIDTH


def clamp_negative(x: Column) -> Column:
    """Replace each element below 0 with 0.0.

    Null elements stay null, NaN stays NaN (it is not below 0), -0.0 and
    positives are unchanged, a null array stays null.  Written as a
    comparison rather than ``greatest`` so that nulls are not turned into 0.
    """
    return F.transform(x, lambda v: F.when(v < 0, F.lit(0.0)).otherwise(v))


def finite_features(x: Column) -> Column:
    """Put 0.0 in place of NaN and infinite elements, which ``pyspark.ml`` refuses."""
    return F.transform(x, lambda v: F.when(F.isnan(v) | (F.abs(v) == float("inf")), F.lit(0.0)).otherwise(v))


def usable_features(x: Column, width: int = DEFAULT_WIDTH) -> Column:
    """True when ``x`` has exactly ``width`` elements, none null or NaN."""
    return (
        x.isNotNull()
        & (F.size(x) == width)
        & ~F.exists(x, lambda v: v.isNull() | F.isnan(v))
    )
