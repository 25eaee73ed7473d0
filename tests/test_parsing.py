"""Line parsing: header rule, field splitting, the number rule, bad-line reasons."""

import math

import pytest
from pyspark.sql import functions as F

from gradeflow.functions import parsing
from gradeflow.operators import ingest


# Every line, path and request below is made up for the tests; the malformed
# ones are malformed on purpose.
def lines_frame(spark, values, file_id=1):
    rows = [(i + 1, file_id, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id bigint, file_id bigint, line_no bigint, value string")


def by_id(df):
    return {r["line_id"]: r for r in df.collect()}


def test_good_lines_parse(spark):
    values = [
        '""f0"";""f1"";""grade""',
        "7.5;0.25;5",
        "-1.5;2e1;3",
        " 6 ; 0.5 ;10",
        "1;2;1;;",
        '1;"";4',
    ]
    out = by_id(ingest.classify_lines(lines_frame(spark, values), width=2))
    assert set(out) == {2, 3, 4, 5}
    assert (out[2]["label"], out[2]["x"]) == (4.0, [7.5, 0.25])
    assert (out[3]["label"], out[3]["x"]) == (2.0, [-1.5, 20.0])
    assert (out[4]["label"], out[4]["x"]) == (9.0, [6.0, 0.5])
    assert (out[5]["label"], out[5]["x"]) == (0.0, [1.0, 2.0])
    assert all(r["reason"] is None for r in out.values())


@pytest.mark.parametrize(
    "line, reason",
    [
        ('"f0";"f1";"grade"', "bad_number"),
        ("", "no_fields"),
        (";;;", "no_fields"),
        ("1;;5", "bad_number"),
        ("7,4;1;5", "bad_number"),
        ("1;2;3;5", "wrong_width"),
        ("1;2;0", "bad_grade"),
        ("1;2;11", "bad_grade"),
        ("1;2;4.5", "bad_grade"),
        ("1;2;-1", "bad_grade"),
        ("1;2;NaN", "bad_grade"),
        ("nan;2;5", "bad_number"),
        ("1;2", "wrong_width"),
    ],
)
def test_bad_lines_have_reasons(spark, line, reason):
    out = ingest.classify_lines(lines_frame(spark, [line]), width=2).collect()
    assert out[0]["reason"] == reason


def test_strict_parse_fails_on_a_bad_line(spark):
    good = lines_frame(spark, ["1;2;5", "3;4;6"])
    assert ingest.parse_graded_lines(good, width=2).count() == 2
    bad = lines_frame(spark, ["1;2;5", "1;2;3;5"])
    with pytest.raises(Exception, match="bad line"):
        ingest.parse_graded_lines(bad, width=2).count()
    # The check survives column pruning: selecting nothing but ids still fails.
    with pytest.raises(Exception, match="bad line"):
        ingest.parse_graded_lines(bad, width=2).select("line_id").collect()


@pytest.mark.parametrize(
    "text, expected",
    [
        ("5", 5.0), ("6.0", 6.0), ("+7", 7.0), ("-0", -0.0), ("5.", 5.0), (".5", 0.5),
        ("7.4e0", 7.4), ("1E-3", 0.001), ("1e400", math.inf), ("NaN", math.nan),
        ("-Infinity", -math.inf), ("+NaN", math.nan), (" \t12\r", 12.0),
        ("0.1234567890123456789", 0.1234567890123456789), ("12345678901234567", 12345678901234567.0),
        ("7,4", None), ("nan", None), ("inf", None), ("0x10", None), ("1.5d", None),
        ("1 2", None), ("", None), ("e5", None), ("+", None), ("--1", None), (" 5", None),
    ],
)
def test_number_rule(spark, text, expected):
    got = spark.createDataFrame([(text,)], "f string").select(
        parsing.parse_number(F.col("f")).alias("v")
    ).first()["v"]
    if expected is None:
        assert got is None
    elif isinstance(expected, float) and math.isnan(expected):
        assert math.isnan(got)
    else:
        assert got == expected and math.copysign(1, got) == math.copysign(1, expected)


@pytest.mark.parametrize(
    "line, fields",
    [
        ("1;2;1;;", ["1", "2", "1"]),
        (";;;;", []),
        ("", []),
        (" a ; b ", [" a ", " b "]),
        ("1;;5", ["1", "", "5"]),
        (";5", ["", "5"]),
        ("x;\r", ["x", "\r"]),
    ],
)
def test_split_fields(spark, line, fields):
    got = spark.createDataFrame([(line,)], "v string").select(
        parsing.split_fields(F.col("v")).alias("f")
    ).first()["f"]
    assert got == fields


def test_only_one_trailing_carriage_return_is_removed(spark):
    df = spark.createDataFrame([("a\r",), ("a\r\r",), ("a\rb",), ("a",)], "value string")
    got = [r["v"] for r in df.select(parsing.strip_line_break(F.col("value")).alias("v")).collect()]
    assert got == ["a", "a\r", "a\rb", "a"]


def test_header_rule_drops_marker_anywhere(spark):
    lines = lines_frame(spark, ['""a"";""b""', '1;"";3', '"a";"b"', "1;2;3"])
    kept = [r["line_id"] for r in ingest.drop_header_lines(lines).collect()]
    assert sorted(kept) == [3, 4]


def test_extract_label_and_features(spark):
    lines = lines_frame(spark, ["1;2;6.0", "a;2;5", "1;2;x", "", "7"])
    labels = by_id(ingest.extract_label(lines))
    feats = by_id(ingest.extract_features(lines))
    assert (labels[1]["grade_text"], labels[1]["label"]) == ("6.0", 5.0)
    assert labels[2]["label"] == 4.0 and feats[2]["x"] is None
    assert labels[3]["label"] is None and feats[3]["x"] == [1.0, 2.0]
    assert labels[4]["grade_text"] is None and feats[4]["n_features"] == 0 and feats[4]["x"] is None
    assert feats[5]["n_features"] == 0 and feats[5]["x"] == [] and labels[5]["label"] == 6.0


def test_model_type_rule_matches_on_both_sides(spark):
    args = ["0", "01", "+2", "-1", "7", " 2", "two", "2147483647", "2147483648", "", "1.0"]
    df = spark.createDataFrame([(a,) for a in args], "a string")
    sql_side = [r["t"] for r in df.select(parsing.valid_model_type(F.col("a")).alias("t")).collect()]
    py_side = [parsing.parse_model_type(a) for a in args]
    assert sql_side == py_side == [0, 1, 2, -1, 7, None, None, 2147483647, None, None, None]
