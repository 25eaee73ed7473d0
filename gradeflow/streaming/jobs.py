"""Structured Streaming versions of the ingest, scoring and accuracy jobs.

Every job reads a streaming DataFrame (for example a file source over a
landing folder), keeps its progress in a checkpoint folder, and writes its
output with ``foreachBatch`` into one sub-folder per micro-batch
(``batch_id=<n>``), overwritten if the batch is replayed after a failure.
A restart from the checkpoint therefore neither loses nor duplicates rows.

* Replayed copies are equal in every column, so a copy bears the arrival time of its
  original.  The ids of each arrival day lie in a folder of their own beside the
  checkpoint's progress, and a batch looks its rows up in the folders of the days it
  holds.  No job keeps rows or ids in Spark's state store, which would grow forever.
* Tables that sum up the stream (current samples, running totals) are merged on read:
  each batch appends what it changes, and reading the table merges all batches.  Every
  so many batches the merged table is written as a base, which bounds what a read has
  to merge.  A table is thus complete at any time, also while a batch is being written.

Rows may arrive in any order and any time late: no job drops a row for that.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gradeflow.functions.parsing import DEFAULT_WIDTH, strip_line_break
from gradeflow.functions.times import as_instants, hour_start
from gradeflow.functions.vectors import usable_features
from gradeflow.operators import ingest
from gradeflow.operators import samples as smp
from gradeflow.operators.naive_bayes import fit_naive_bayes
from gradeflow.operators.store import NAIVE_BAYES, model_path, save_model
from gradeflow.plans.modeling import predict_kind
from gradeflow.session import list_children, path_exists

BATCH_COLUMN = "batch_id"


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(_batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str, after: int = -1) -> DataFrame:
    """All rows written by a job's batches, or by those ``after`` one of them
    (``schema`` when there are none yet)."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(root).where(F.col(BATCH_COLUMN) > after).drop(BATCH_COLUMN)


def _start(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool,
) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _without_replays(batch: DataFrame, batch_id: int, key: str, checkpoint: str) -> DataFrame:
    """Rows of a batch that no earlier one had, once each, however late they come.

    The new ids are written by day of arrival (``received_at``).  Folders of days that
    can't be replayed any more may be deleted.
    """
    spark, seen = batch.sparkSession, f"{checkpoint.rstrip('/')}/seen-ids"
    day = F.date_format("received_at", "yyyy-MM-dd")
    once = batch.dropDuplicates([key])
    days = [f"{seen}/day={r[0]}" for r in batch.select(day).distinct().collect()]
    known = [path for path in days if path_exists(spark, path)]
    if known:
        # A batch that is run again must not meet the ids that it wrote itself.
        schema = f"{key} {batch.schema[key].dataType.simpleString()}, {BATCH_COLUMN} long"
        ids = spark.read.schema(schema).option("basePath", seen).parquet(*known)
        once = once.join(ids.where(F.col(BATCH_COLUMN) < batch_id).select(key), key, "left_anti")
    (once.select(key, day.alias("day"), F.lit(batch_id).cast("long").alias(BATCH_COLUMN)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day", BATCH_COLUMN).parquet(seen))
    return once


# --- tables merged on read --------------------------------------------------

Merge = Callable[[DataFrame], DataFrame]


def _write_change(change: DataFrame, table: str, batch_id: int, merge: Merge, merge_every: int) -> None:
    """Append what a batch changes, and now and then the merged table as a new base.

    Older bases and batches stay for whoever still reads them.
    """
    _write_batch(change, f"{table}/changes", batch_id)
    if (batch_id + 1) % merge_every == 0:
        # A batch that is run again must not read the base that it replaces.
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in change.schema)
        _write_batch(_merged(change.sparkSession, table, merge, schema, batch_id), f"{table}/base", batch_id)


def _merged(spark: SparkSession, table: str, merge: Merge, schema: str, before: int | None = None) -> DataFrame:
    """The table from its newest complete base (of a batch ``before`` the given one) and the batches after it."""
    bases = sorted(int(name.split("=")[1]) for name in list_children(spark, f"{table}/base")
                   if name.startswith(f"{BATCH_COLUMN}="))
    for base in reversed(bases):
        path = _batch_path(f"{table}/base", base)
        if (before is None or base < before) and path_exists(spark, f"{path}/_SUCCESS"):
            changes = read_batches(spark, f"{table}/changes", schema, after=base)
            return merge(spark.read.parquet(path).unionByName(changes))
    return merge(read_batches(spark, f"{table}/changes", schema))


def _add_up(key: str, *counts: str) -> Merge:
    return lambda rows: rows.groupBy(key).agg(*[F.sum(c).cast("long").alias(c) for c in counts])


# --- current samples -------------------------------------------------------

SAMPLES_SCHEMA = (
    "sample_id bigint, revision int, lab string, measured_at timestamp, "
    "received_at timestamp, x array<double>, grade int"
)


def upsert_samples(
    samples: DataFrame, table: str, checkpoint: str, available_now: bool = True,
    merge_every: int = 20,
) -> StreamingQuery:
    """Keep the current-samples table at ``table`` up to date from a stream.

    A table belongs to one checkpoint.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_change(smp.latest_samples(batch), table, batch_id, smp.latest_samples, merge_every)

    return _start(samples, handle, checkpoint, available_now)


def current_samples(spark: SparkSession, table: str) -> DataFrame:
    """The current-samples table: highest revision per sample over all batches,
    with its times presented as instants."""
    return as_instants(_merged(spark, table, smp.latest_samples, SAMPLES_SCHEMA), "measured_at", "received_at")


# --- training ---------------------------------------------------------------


def train_naive_bayes(
    samples: DataFrame, store_root: str, table: str, checkpoint: str, width: int = DEFAULT_WIDTH,
    available_now: bool = True, merge_every: int = 20,
) -> StreamingQuery:
    """Keep the naive Bayes model of the store up to date with the samples that have arrived.

    After each batch the model is that of the highest revision of every sample so far.
    It is fitted on the merged table at ``table``, in one aggregation, and not by taking
    old values off running sums: rounding would then depend on the batches, and an
    infinite measure could never be taken back.  Nothing is saved before the first
    training example.
    """
    def merge(rows: DataFrame) -> DataFrame:
        return smp.latest_samples(rows, smp.EXAMPLE_COLUMNS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_change(merge(batch), table, batch_id, merge, merge_every)
        current = _merged(batch.sparkSession, table, merge, "sample_id bigint, revision int, x array<double>, grade int")
        model = fit_naive_bayes(smp.labeled_vectors(current, width).where(F.col("split") == smp.TRAIN), width)
        path = model_path(store_root, NAIVE_BAYES)
        if model.labels or path_exists(batch.sparkSession, path):
            save_model(batch.sparkSession, NAIVE_BAYES, model, path)

    return _start(samples, handle, checkpoint, available_now)


# --- parsing lines ---------------------------------------------------------

RECORDS_SCHEMA = "line_id bigint, file_id bigint, line_no bigint, label double, x array<double>"
QUARANTINE_SCHEMA = "line_id bigint, file_id bigint, line_no bigint, value string, reason string"


def parse_lines(
    lines: DataFrame,
    records: str,
    quarantine: str,
    checkpoint: str,
    width: int = DEFAULT_WIDTH,
    available_now: bool = True,
) -> StreamingQuery:
    """Parse arriving lines into a records table and a quarantine table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = _classified(batch, batch_id, checkpoint, width).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _write_batch(ingest.good_records(classified), records, batch_id)
            _write_batch(ingest.quarantined(classified), quarantine, batch_id)
        finally:
            classified.unpersist()

    return _start(lines, handle, checkpoint, available_now)


def _classified(batch: DataFrame, batch_id: int, checkpoint: str, width: int) -> DataFrame:
    lines = _without_replays(batch, batch_id, "line_id", checkpoint)
    return ingest.classify_lines(lines.withColumn("value", strip_line_break(F.col("value"))), width)


# --- scoring lines ---------------------------------------------------------

PREDICTIONS_SCHEMA = "line_id bigint, file_id bigint, label double, prediction double"


def _files_with_role(lines: DataFrame, files: DataFrame, role: str) -> DataFrame:
    chosen = files.where(F.col("role") == role).select("file_id")
    return lines.join(chosen, "file_id", "left_semi")


def score_lines(
    lines: DataFrame,
    files: DataFrame,
    kind: str,
    model,
    predictions: str,
    quarantine: str,
    checkpoint: str,
    role: str = "test",
    width: int = DEFAULT_WIDTH,
    available_now: bool = True,
) -> StreamingQuery:
    """Score arriving lines of files with ``role`` with a model loaded once
    for the run; good records' predictions are appended, bad lines go to
    quarantine."""
    spark = lines.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = _classified(batch, batch_id, checkpoint, width).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            good = ingest.good_records(classified)
            scored = predict_kind(spark, kind, model, good, "prediction", "x")
            _write_batch(
                scored.select("line_id", "file_id", "label", "prediction"), predictions, batch_id
            )
            _write_batch(ingest.quarantined(classified), quarantine, batch_id)
        finally:
            classified.unpersist()

    return _start(_files_with_role(lines, files, role), handle, checkpoint, available_now)


# --- running accuracy per file ---------------------------------------------


def accuracy_by_file(
    lines: DataFrame,
    files: DataFrame,
    model,
    out: str,
    checkpoint: str,
    role: str = "test",
    width: int = DEFAULT_WIDTH,
    available_now: bool = True,
    merge_every: int = 20,
) -> StreamingQuery:
    """Running good/bad/correct counts per file with naive Bayes; :func:`file_accuracy` reads them."""
    good = F.col("reason").isNull()

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = model.transform(_classified(batch, batch_id, checkpoint, width), "x").groupBy("file_id").agg(
            F.count_if(good).alias("n"),
            F.count_if(~good).alias("bad"),
            F.count_if(good & (F.col("prediction") == F.col("label"))).alias("correct"),
        )
        _write_change(counts, out, batch_id, _add_up("file_id", "n", "bad", "correct"), merge_every)

    return _start(_files_with_role(lines, files, role), handle, checkpoint, available_now)


def file_accuracy(spark: SparkSession, table: str) -> DataFrame:
    """``file_id, n, bad, correct, accuracy`` of each file with a good record, as far as its lines have come."""
    totals = _merged(spark, table, _add_up("file_id", "n", "bad", "correct"), "file_id long, n long, bad long, correct long")
    return totals.where("n > 0").select("*", (F.col("correct") / F.col("n")).alias("accuracy"))


# --- accuracy per hour of measurement --------------------------------------


def accuracy_by_hour(
    samples: DataFrame,
    model,
    out: str,
    checkpoint: str,
    width: int = DEFAULT_WIDTH,
    late_after: str = "24 hours",
    available_now: bool = True,
    merge_every: int = 20,
) -> StreamingQuery:
    """Naive Bayes accuracy per hour of measurement over first revisions of
    holdout samples received at most ``late_after`` after measurement.
    :func:`hourly_accuracy` reads it."""
    on_time = F.col("received_at") <= F.col("measured_at") + F.expr(f"INTERVAL {late_after}")
    counted = samples.where(
        (F.col("revision") == 1)
        & F.col("grade").between(1, 10)
        & usable_features(F.col("x"), width)
        & (smp.split_of(F.col("sample_id")) == smp.HOLDOUT)
        & on_time
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = model.transform(_without_replays(batch, batch_id, "sample_id", checkpoint), "x")
        counts = scored.groupBy(hour_start(F.col("measured_at")).alias("window_start")).agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("prediction") == (F.col("grade") - 1).cast("double")).alias("correct"),
        )
        _write_change(counts, out, batch_id, _add_up("window_start", "n", "correct"), merge_every)

    return _start(counted, handle, checkpoint, available_now)


def hourly_accuracy(spark: SparkSession, table: str) -> DataFrame:
    """``window_start, n, correct, accuracy`` of each hour, as far as its samples have come."""
    totals = _merged(spark, table, _add_up("window_start", "n", "correct"), "window_start timestamp_ntz, n long, correct long")
    return as_instants(totals, "window_start").select("*", (F.col("correct") / F.col("n")).alias("accuracy"))
