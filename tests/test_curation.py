"""Mended lines and merged training sets, on made-up lines with faults put in on purpose."""

from datetime import datetime, timedelta

from gradeflow.operators import curation
from gradeflow.operators.ingest import parse_graded_lines
from gradeflow.plans import ingest_jobs
from gradeflow.sources.landing import delivered_files, lines_from_text_files

T0 = datetime(2026, 3, 1)
LINES = "line_id bigint, file_id bigint, line_no bigint, value string, received_at timestamp_ntz"


def lines_of(spark, rows):
    return spark.createDataFrame([(i, file, i, value, T0 + timedelta(hours=hour)) for i, file, value, hour in rows], LINES)


def test_common_faults_are_mended(spark):
    values = ["1;2;3", "\ufeff1;2;3", "1,5; nAn ;3", "1;-NAN;3;;", "\ufeff\ufeff1;2;3", "1,2,3;2;3", "1;2,;4,0", "1;2;11", "", "1;;3", "1;2;3;4", "x;2;3"]
    got = {r["line_id"]: r for r in curation.mend_lines(lines_of(spark, [(i, 1, v, 0) for i, v in enumerate(values)]), 2).collect()}
    assert [got[i]["was_bad"] for i in range(len(values))] == [False] + [True] * 11
    assert [got[i]["reason"] for i in range(len(values))] == [
        None, None, None, None, "bad_number", "bad_number", None, "bad_grade", "no_fields", "bad_number", "wrong_width", "bad_number"]
    assert repr(got[2]["x"]) == "[1.5, nan]" and (got[6]["x"], got[6]["label"]) == ([1.0, 2.0], 3.0)
    assert got[7]["x"] is None and got[7]["label"] is None


def test_equal_records_are_merged_and_leaks_left_out(spark):
    rows = [(1, 10, "1;NaN;3", 5), (2, 11, "1.0;NaN;3.0", 2), (3, 10, "0;1;3", 2), (4, 10, "-0.0;1e0;3", 2), (5, 10, "7;7;7", 1), (6, 20, "7;7.0;7", 9),
            (7, 20, "8;8;8", 1), (8, 10, "7;7;8", 1), (9, 10, "bad", 1), (10, 99, "5;5;5", 1)]
    files = spark.createDataFrame([(10, "train", "a"), (11, "train", None), (11, "train", None), (20, "test", "b")], "file_id bigint, role string, lab string")
    got = curation.merge_training_records(lines_of(spark, rows), files, 2).collect()
    assert sorted((r["line_id"], r["file_id"], r["lab"], r["copies"]) for r in got) == [(2, 11, None, 2), (3, 10, "a", 2), (8, 10, "a", 1)]


def as_text(rows):
    return sorted(repr((r["label"], r["x"])) for r in rows)


def test_written_files_parse_to_the_same_records(spark, tiny_tables, scratch):
    for _ in range(2):  # the second set replaces the first
        merged = ingest_jobs.build_training_set(spark, tiny_tables, f"{scratch}/set").collect()
    assert merged and as_text(parse_graded_lines(lines_from_text_files(spark, f"{scratch}/set")).collect()) == as_text(merged)

    bad = ingest_jobs.mend_delivered_files(spark, tiny_tables, f"{scratch}/files")
    assert {r["line_id"] for r in bad.collect()} == {r["line_id"] for r in ingest_jobs.quarantine_bad_lines(spark, tiny_tables).collect()}
    mended = curation.mend_lines(ingest_jobs.landing.landed_lines(spark, tiny_tables)).where("reason is null")
    assert as_text(parse_graded_lines(lines_from_text_files(spark, f"{scratch}/files")).collect()) == as_text(mended.collect())
    for row in delivered_files(spark, tiny_tables).limit(5).collect():
        own = mended.where(mended["file_id"] == row["file_id"]).count()
        assert lines_from_text_files(spark, f"{scratch}/files/{row['path']}").count() == own
