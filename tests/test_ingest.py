"""Ingest operators on small landing tables built here, odd rows included."""

import os
from datetime import datetime, timedelta

import pytest

from gradeflow.operators import ingest
from gradeflow.sources.landing import distinct_lines, lines_from_text_files

# Every line, path and request below is made up for the tests; the malformed
# ones are malformed on purpose.
LINES = "line_id bigint, file_id bigint, line_no bigint, value string, received_at timestamp_ntz"
FILES = (
    "file_id bigint, path string, role string, lab string, delivered_at timestamp_ntz, "
    "declared_rows bigint, note string"
)
T0 = datetime(2026, 3, 1)


def landing(spark):
    good = "7.4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4;5"
    rows = [
        (1, 10, 1, '""m1"";""grade""\r', T0),
        (2, 10, 2, good + "\r", T0),
        (2, 10, 2, good + "\r", T0),                     # replayed row
        (3, 10, 3, "7,4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4;5", T0),
        (4, 10, 4, good, T0 + timedelta(days=3)),        # late
        (5, 10, 1_000_000_004, good, T0 + timedelta(days=4)),  # re-sent copy of line 4
        (6, 20, 1, good + ";;", T0),
        (7, 20, 2, "", T0),
        (8, 20, 3, good.replace(";5", ";11"), T0),
        (9, 20, 4, good + ";3", T0),
        (10, 20, 5, '1;"";3', T0),
    ]
    files = [
        (10, "landing/lab-a/train/drop-1/batch-1.csv", "train", "lab-a", T0, 3, None),
        (20, "landing/lab-b/test/drop-2/batch-2.csv", "test", "lab-b", T0, None, "  note  "),
        (30, "landing/lab-b/test/drop-2/batch-3.csv", "test", "lab-b", T0, 0, None),
    ]
    lines = distinct_lines(spark.createDataFrame(rows, LINES))
    return lines, spark.createDataFrame(files, FILES)


def test_count_samples(spark):
    lines, files = landing(spark)
    got = {r["file_id"]: r["n"] for r in ingest.count_samples(lines, files).collect()}
    assert got == {10: 4, 20: 4, 30: 0}


def test_quarantine_law_and_reasons(spark, scratch):
    lines, _ = landing(spark)
    quarantine = ingest.quarantine_bad_lines(lines, f"{scratch}/records", f"{scratch}/quarantine")
    bad = {r["line_id"]: r["reason"] for r in quarantine.collect()}
    assert bad == {3: "bad_number", 7: "no_fields", 8: "bad_grade", 9: "wrong_width"}
    records = spark.read.parquet(f"{scratch}/records")
    assert sorted(r["line_id"] for r in records.collect()) == [2, 4, 5, 6]
    kept = ingest.kept_lines(lines).count()
    assert records.count() + quarantine.count() == kept


def test_audit_accounts_for_every_line(spark):
    lines, files = landing(spark)
    audit = {r["file_id"]: r for r in ingest.ingest_audit_by_file(lines, files).collect()}
    a = audit[10]
    assert (a["lines"], a["dropped"], a["parsed"], a["bad"], a["late"]) == (5, 1, 3, 1, 2)
    assert a["matches"] is True
    b = audit[20]
    assert (b["lines"], b["dropped"], b["parsed"], b["bad"]) == (5, 1, 1, 3) and b["matches"] is None
    assert audit[30]["lines"] == 0 and audit[30]["matches"] is True
    assert all(r["lines"] == r["dropped"] + r["parsed"] + r["bad"] for r in audit.values())


def test_check_row_width(spark):
    lines, _ = landing(spark)
    got = {r["file_id"]: r for r in ingest.check_row_width(lines).collect()}
    assert set(got) == {10, 20}
    assert (got[10]["min_fields"], got[10]["max_fields"], got[10]["ragged"]) == (12, 12, False)
    assert (got[20]["min_fields"], got[20]["max_fields"], got[20]["rows"], got[20]["odd_rows"]) == (12, 13, 3, 1)
    assert got[20]["ragged"] is True


def test_preview_takes_smallest_line_numbers_per_file(spark):
    rows = [(i, 1 + i % 2, 100 - i, f"{i};{i}", T0) for i in range(60)]
    rows += [rows[-1]] * 25  # many copies of one of the first lines
    lines = distinct_lines(spark.createDataFrame(rows, LINES))
    out = ingest.preview_records(lines, n=10).collect()
    for file_id in (1, 2):
        nos = sorted(r["line_no"] for r in out if r["file_id"] == file_id)
        expected = sorted(100 - i for i in range(60) if 1 + i % 2 == file_id)[:10]
        assert nos == expected
    assert all(r["label"] is not None for r in out)


def test_strict_parse_of_a_clean_file_set(spark):
    lines, _ = landing(spark)
    clean = lines.where("file_id = 10 and line_id <> 3")
    out = ingest.parse_graded_lines(clean).collect()
    assert sorted(r["line_id"] for r in out) == [2, 4, 5]
    assert all(r["label"] == 4.0 and len(r["x"]) == 11 for r in out)
    with pytest.raises(Exception, match="bad line"):
        ingest.parse_graded_lines(lines.where("file_id = 10")).count()


def test_real_text_files_parse_like_landed_lines(spark, scratch):
    folder = f"{scratch}/drop"
    os.makedirs(folder)
    good = "7.4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4;5"
    with open(f"{folder}/a.csv", "w", newline="") as fh:
        fh.write('""m1"";""grade""\r\n' + good + "\r\n" + good.replace(";5", ";7") + ";;\r\n")
    with open(f"{folder}/b.csv", "w", newline="") as fh:
        fh.write(good + "\n" + "7,4;1;5\n")
    lines = lines_from_text_files(spark, folder)
    classified = ingest.classify_lines(lines).collect()
    assert len(classified) == 4
    assert sorted(r["label"] for r in classified if r["reason"] is None) == [4.0, 4.0, 6.0]
    assert [r["reason"] for r in classified if r["reason"]] == ["bad_number"]
    assert len({r["file_id"] for r in classified}) == 2
    with pytest.raises(Exception, match="bad line"):
        ingest.parse_graded_lines(lines).count()
