"""Column expressions that read graded records out of delimited lines.

A record line is ``m1;...;md;grade``: every field a decimal number, the last
one the grade from 1 to 10.  All expressions here are built-in Spark SQL
expressions, so they run on the executors inside generated code; strictness
does not depend on the session's ANSI setting because every number goes
through an explicit pattern check and ``try_cast``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two adjacent double quotes mark a line to drop (the header rule).
HEADER_MARKER = '""'
# Field delimiter of delivered files.
FIELD_DELIMITER = ";"
# A grade written in a file is the label plus one (grades 1..10, labels 0..9).
LABEL_OFFSET = 1.0
# Number of grades, and so of classes.
NUM_CLASSES = 10
# Number of measures per record.
DEFAULT_WIDTH = 11

# Reasons a kept line is not a record, in the order they are tested.
REASON_NO_FIELDS = "no_fields"
REASON_BAD_NUMBER = "bad_number"
REASON_WRONG_WIDTH = "wrong_width"
REASON_BAD_GRADE = "bad_grade"

# A number: optional sign, then digits with optional point and fraction (or a
# point and fraction), optional exponent; or NaN / Infinity.  Characters at or
# below U+0020 around it are ignored.  \A and \z anchor the whole field.
_NUMBER_BODY = r"[+-]?(?:NaN|Infinity|(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
_PADDING = r"[\x00-\x20]*"
NUMBER_PATTERN = r"\A" + _PADDING + "(" + _NUMBER_BODY + ")" + _PADDING + r"\z"

# NaN in any letter case, as other programs write it.
ANY_NAN_PATTERN = r"\A" + _PADDING + r"[+-]?(?i:nan)" + _PADDING + r"\z"
BYTE_ORDER_MARK = "\ufeff"

# A model-type argument: optional sign and decimal digits, nothing else.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def strip_line_break(value: Column) -> Column:
    """Remove one trailing carriage return, the rest of a CRLF line break."""
    return F.when(
        value.endswith("\r"), value.substr(F.lit(1), F.length(value) - 1)
    ).otherwise(value)


def has_header_marker(value: Column) -> Column:
    return value.contains(HEADER_MARKER)


def split_fields(value: Column) -> Column:
    """Fields of a line split at every ``;``; empty fields at the end dropped.

    ``1;2;1;;`` gives three fields; ``;;;;`` and the empty line give none.
    """
    body = F.rtrim(value, F.lit(FIELD_DELIMITER))
    return F.when(body == "", F.array().cast("array<string>")).otherwise(
        F.split(body, FIELD_DELIMITER, -1)
    )


def parse_number(field: Column) -> Column:
    """The field as a double, or null if it is not a number by the rule above.

    The value is the nearest double to the decimal text; NaN, +/-Infinity and
    -0.0 are kept as such.
    """
    text = F.regexp_extract(field, NUMBER_PATTERN, 1)
    return F.when(text != "", text.try_cast("double"))


def parse_all(fields: Column) -> Column:
    """Every field parsed; non-numbers become null elements."""
    return F.transform(fields, parse_number)


def mend_number(field: Column) -> Column:
    """Like :func:`parse_number`, but also reads a decimal comma and NaN in any letter case.

    Two commas never make a number, so all can be read as points.
    """
    return F.coalesce(
        parse_number(F.translate(field, ",", ".")),
        F.when(field.rlike(ANY_NAN_PATTERN), F.lit(float("nan"))),
    )


def strip_byte_order_mark(value: Column) -> Column:
    """Remove one byte order mark from the start of a line."""
    return F.when(value.startswith(BYTE_ORDER_MARK), value.substr(F.lit(2), F.length(value))).otherwise(value)


def record_text(label: Column, x: Column) -> Column:
    """A record as a line of a delivered file: the measures and the grade."""
    return F.concat_ws(FIELD_DELIMITER, x.cast("array<string>"), (label + F.lit(LABEL_OFFSET)).cast("int").cast("string"))


def feature_part(values: Column) -> Column:
    """All parsed fields but the last (empty when there is only one)."""
    return F.slice(values, 1, F.greatest(F.size(values) - 1, F.lit(0)))


def grade_part(values: Column) -> Column:
    """The last parsed field, null when there are no fields."""
    return F.when(F.size(values) >= 1, F.element_at(values, -1))


def whole_grade(grade: Column) -> Column:
    """True when the grade is a whole number from 1 to NUM_CLASSES."""
    return grade.isin([float(g) for g in range(1, NUM_CLASSES + 1)])


def bad_line_reason(values: Column, width: int | Column) -> Column:
    """First reason that applies, or null for a good record line.

    ``values`` are the parsed fields (see :func:`parse_all`).
    """
    n = F.size(values)
    width = F.lit(width) if isinstance(width, int) else width
    return (
        F.when(n == 0, F.lit(REASON_NO_FIELDS))
        .when(F.exists(values, lambda v: v.isNull()), F.lit(REASON_BAD_NUMBER))
        .when(n - 1 != width, F.lit(REASON_WRONG_WIDTH))
        .when(~whole_grade(grade_part(values)), F.lit(REASON_BAD_GRADE))
    )


def label_of_grade(grade: Column) -> Column:
    return (grade - F.lit(LABEL_OFFSET)).cast("double")


def parse_model_type(arg: str | None) -> int | None:
    """The same rule as :func:`valid_model_type`, for one argument string."""
    if arg is None or re.fullmatch(r"[+-]?[0-9]+", arg) is None:
        return None
    value = int(arg)
    return value if -(2**31) <= value < 2**31 else None


def valid_model_type(arg: Column) -> Column:
    """The model-type argument as an int, or null unless it is a base-10
    integer with optional sign, no spaces, inside the 32-bit range."""
    return F.when(arg.rlike(INTEGER_PATTERN), arg.try_cast("int"))
