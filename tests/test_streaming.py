"""Streaming jobs: results after stops and restarts equal the batch results."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gradeflow.operators import ingest
from gradeflow.operators import samples as smp
from gradeflow.operators.naive_bayes import fit_naive_bayes
from gradeflow.operators.store import NAIVE_BAYES, load_model, model_path
from gradeflow.sources.landing import distinct_lines
from gradeflow.streaming import jobs

LINES = "line_id bigint, file_id bigint, line_no bigint, value string, received_at timestamp_ntz"
FILES = (
    "file_id bigint, path string, role string, lab string, delivered_at timestamp_ntz, "
    "declared_rows bigint, note string"
)
SAMPLES = jobs.SAMPLES_SCHEMA.replace("timestamp", "timestamp_ntz")
T0 = datetime(2026, 2, 1)


def run_in_drops(spark, rows, schema, landing, start, drops=3):
    """Deliver ``rows`` (already in arrival order) as ``drops`` files, running
    the stream to completion after each, restarting from its checkpoint."""
    size = (len(rows) + drops - 1) // drops
    for i in range(drops):
        spark.createDataFrame(rows[i * size:(i + 1) * size], schema).coalesce(1).write.mode(
            "append").parquet(landing)
        source = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        query = start(source)
        query.awaitTermination()
        assert query.exception() is None


def line_rows():
    good = "7.4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4;{g}"
    rows = []
    lid = 0
    for k in range(60):
        lid += 1
        at = T0 + timedelta(hours=k)
        value = good.format(g=1 + k % 10)
        if k % 13 == 0:
            value = "7,4;1;5"                      # made-up bad line
        if k % 17 == 0:
            value = '""m1"";""grade""'             # header repeated mid-file
        rows.append((lid, 1 + k % 3, k + 1, value + ("\r" if k % 2 else ""), at))
        if k % 11 == 0:
            rows.append(rows[-1])                  # replayed copy, same arrival time
    return rows


def test_parse_lines_stream_equals_batch(spark, scratch):
    rows = line_rows()
    run_in_drops(
        spark, rows, LINES, f"{scratch}/landing",
        lambda src: jobs.parse_lines(src, f"{scratch}/records", f"{scratch}/quarantine", f"{scratch}/ck"),
    )
    got_records = jobs.read_batches(spark, f"{scratch}/records", jobs.RECORDS_SCHEMA)
    got_quarantine = jobs.read_batches(spark, f"{scratch}/quarantine", jobs.QUARANTINE_SCHEMA)
    classified = ingest.classify_lines(distinct_lines(spark.createDataFrame(rows, LINES)))
    want_records = ingest.good_records(classified)
    want_quarantine = ingest.quarantined(classified)
    assert sorted(got_records.collect()) == sorted(want_records.collect())
    assert sorted(got_quarantine.collect()) == sorted(want_quarantine.collect())
    assert got_records.count() == got_records.select("line_id").distinct().count()


def test_upsert_samples_stream_equals_batch(spark, scratch):
    x = [1.0] * 11
    rows = []
    for sid in range(30):
        at = T0 + timedelta(hours=sid)
        rows.append((sid, 1, "lab", at, at, x, 5))
        if sid % 4 == 0:
            rows.append((sid, 2, "lab", at, at + timedelta(days=2), [2.0] * 11, 6))
        if sid % 6 == 0:
            rows.append((sid, 1, "lab", at, at, x, 5))  # replay
    # A stale revision arriving after the newer one must not win.
    rows.append((0, 1, "lab", T0, T0 + timedelta(days=40), x, 5))
    rows.sort(key=lambda r: r[4])
    run_in_drops(
        spark, rows, SAMPLES, f"{scratch}/landing",
        lambda src: jobs.upsert_samples(src, f"{scratch}/current", f"{scratch}/ck", merge_every=2),
    )
    got = jobs.current_samples(spark, f"{scratch}/current")
    want = smp.latest_samples(spark.createDataFrame(rows, SAMPLES))
    assert sorted(got.collect()) == sorted(want.collect())
    # The base stands in for the batches before it: a made-up revision put there isn't read.
    assert os.path.exists(f"{scratch}/current/base/batch_id=1/_SUCCESS")
    spark.createDataFrame([(0, 99, "lab", T0, T0, x, 5)], SAMPLES).write.mode("overwrite").parquet(
        f"{scratch}/current/changes/batch_id=0")
    assert sorted(jobs.current_samples(spark, f"{scratch}/current").collect()) == sorted(want.collect())


def test_parse_lines_resumes_a_batch_stopped_between_its_two_writes(spark, scratch, monkeypatch):
    rows = line_rows()
    spark.createDataFrame(rows, LINES).write.parquet(f"{scratch}/landing")

    def run():
        source = spark.readStream.schema(LINES).parquet(f"{scratch}/landing")
        jobs.parse_lines(source, f"{scratch}/records", f"{scratch}/quarantine", f"{scratch}/ck").awaitTermination()

    def stop(_):
        raise OSError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(jobs.ingest, "quarantined", stop)
        with pytest.raises(StreamingQueryException):
            run()
    assert os.path.exists(f"{scratch}/records") and not os.path.exists(f"{scratch}/quarantine")
    run()
    classified = ingest.classify_lines(distinct_lines(spark.createDataFrame(rows, LINES)))
    for folder, schema, want in (
        ("records", jobs.RECORDS_SCHEMA, ingest.good_records(classified)),
        ("quarantine", jobs.QUARANTINE_SCHEMA, ingest.quarantined(classified)),
    ):
        assert sorted(jobs.read_batches(spark, f"{scratch}/{folder}", schema).collect()) == sorted(want.collect())


def _model(spark):
    train = spark.createDataFrame(
        [(float(k % 10), [float((k * j) % 7) for j in range(11)]) for k in range(200)],
        "label double, features array<double>",
    )
    return fit_naive_bayes(train)


def test_score_and_file_accuracy_streams(spark, scratch):
    rows = line_rows()
    files = spark.createDataFrame(
        [(f, f"landing/l/test/d/b{f}.csv", "test" if f != 3 else "train", "l", T0, None, None)
         for f in (1, 2, 3)],
        FILES,
    )
    model = _model(spark)
    run_in_drops(
        spark, rows, LINES, f"{scratch}/landing-a",
        lambda src: jobs.score_lines(src, files, NAIVE_BAYES, model, f"{scratch}/pred",
                                     f"{scratch}/q", f"{scratch}/ck-a"),
    )
    run_in_drops(
        spark, rows, LINES, f"{scratch}/landing-b",
        lambda src: jobs.accuracy_by_file(src, files, model, f"{scratch}/totals", f"{scratch}/ck-b", merge_every=2),
    )
    lines = distinct_lines(spark.createDataFrame(rows, LINES)).where("file_id in (1, 2)")
    classified = ingest.classify_lines(lines)
    want = model.transform(ingest.good_records(classified), "x", "prediction").select(
        "line_id", "file_id", "label", "prediction")
    got = jobs.read_batches(spark, f"{scratch}/pred", jobs.PREDICTIONS_SCHEMA)
    assert sorted(got.collect()) == sorted(want.collect())

    totals = {r["file_id"]: r for r in jobs.file_accuracy(spark, f"{scratch}/totals").collect()}
    for fid in (1, 2):
        mine = classified.where(F.col("file_id") == fid)
        good = ingest.good_records(mine)
        n = good.count()
        correct = model.transform(good, "x", "p").where("p = label").count()
        bad = mine.where("reason is not null").count()
        assert (totals[fid]["n"], totals[fid]["bad"], totals[fid]["correct"]) == (n, bad, correct)
    assert set(totals) == {1, 2}


def test_hourly_accuracy_stream_drops_late_rows(spark, scratch):
    model = _model(spark)
    rows = []
    for sid in range(0, 400, 5):                       # holdout ids only, plus a few train ids
        measured = T0 + timedelta(minutes=37 * sid)
        late = sid % 7 == 0
        received = measured + (timedelta(days=3) if late else timedelta(minutes=5))
        x = [float((sid * j) % 7) for j in range(11)]
        rows.append((sid, 1, "lab", measured, received, x, 1 + sid % 10))
        rows.append((sid + 1, 1, "lab", measured, received, x, 1 + sid % 10))  # train split
        if sid % 9 == 0:
            rows.append((sid, 1, "lab", measured, received, x, 1 + sid % 10))  # replay
    rows.append((1000, 1, "lab", T0, T0 + timedelta(hours=24), [1.0] * 11, 3))  # exactly 24 h: counts
    rows.sort(key=lambda r: r[4])
    run_in_drops(
        spark, rows, SAMPLES, f"{scratch}/landing",
        lambda src: jobs.accuracy_by_hour(src, model, f"{scratch}/hourly", f"{scratch}/ck"),
    )
    got = {r["window_start"]: (r["n"], r["correct"]) for r in jobs.hourly_accuracy(spark, f"{scratch}/hourly").collect()}
    kept = {}
    for sid, rev, lab, measured, received, x, grade in {r[0]: r for r in rows}.values():
        if sid % 5 or received - measured > timedelta(hours=24):
            continue
        hour = measured.replace(minute=0, second=0, microsecond=0)
        kept.setdefault(hour, []).append((x, grade - 1.0))
    batch = spark.createDataFrame(
        [(h, float(lab), x) for h, items in kept.items() for x, lab in items],
        "h timestamp_ntz, label double, features array<double>",
    )
    scored = model.transform(batch).groupBy("h").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == F.col("label")).alias("c")
    )
    want = {r["h"]: (r["n"], r["c"]) for r in scored.collect()}
    assert got == want


def test_replays_are_looked_up_by_day_without_growing_state(spark, scratch):
    """A month of lines, a day in each batch, with replays of the day before and one very late line."""
    rows = {day: [(100 * day + i, 1, i, "7;1", T0 + timedelta(days=day)) for i in range(20)] for day in range(6)}
    late = (9999, 1, 1, "7;1", T0 - timedelta(days=300))
    for day in rows:
        batch = rows[day] + (rows[day - 1][:5] if day else []) + ([late, late] if day in (3, 5) else [])
        spark.createDataFrame(batch, LINES).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        source = spark.readStream.schema(LINES).parquet(f"{scratch}/landing")
        jobs.parse_lines(source, f"{scratch}/records", f"{scratch}/quarantine", f"{scratch}/ck").awaitTermination()
    ids = [r["line_id"] for r in jobs.read_batches(spark, f"{scratch}/quarantine", jobs.QUARANTINE_SCHEMA).collect()]
    assert sorted(ids) == sorted([r[0] for some in rows.values() for r in some] + [9999])
    assert not os.path.exists(f"{scratch}/ck/state")
    assert sorted(os.listdir(f"{scratch}/ck/seen-ids/day=2026-02-02")) == ["batch_id=1"]


def test_streamed_model_follows_corrections(spark, scratch):
    """Made-up samples of two measures: corrections move, spoil and outrun earlier revisions."""
    def row(sample, revision, x, grade, hour):
        return (sample, revision, "lab-a", T0, T0 + timedelta(hours=hour), x, grade)

    rows = [row(i, 1, [float(i), 2.0], 1 + i % 3, i) for i in range(1, 13)]
    rows += [row(1, 2, [5.0, float("inf")], 4, 20), row(1, 3, [5.0, 1.0], 2, 21), row(2, 2, None, 3, 22), row(3, 3, [1.0, 1.0], 9, 23),
             row(3, 2, [7.0, 7.0], 8, 24), rows[3], row(5, 1, [0.0, 0.0], 1, 25), row(6, 2, [1.5, 1.5], None, 26)]
    store = f"{scratch}/store"
    for drops, name in ((4, "few"), (7, "many")):
        run_in_drops(spark, rows, SAMPLES, f"{scratch}/{name}/landing", lambda source: jobs.train_naive_bayes(
            source, f"{store}-{name}", f"{scratch}/{name}/samples", f"{scratch}/{name}/checkpoint", width=2, merge_every=3), drops)
        want = fit_naive_bayes(smp.labeled_vectors(smp.latest_samples(spark.createDataFrame(rows, SAMPLES)), 2).where("split = 'train'"), 2)
        assert load_model(spark, NAIVE_BAYES, model_path(f"{store}-{name}", NAIVE_BAYES)) == want
    assert 3.0 not in want.labels and 8.0 in want.labels
