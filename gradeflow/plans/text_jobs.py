"""Jobs fed from delivered text files: the trainer, the scorer and friends.

Paths in a request name delivered files (see :mod:`gradeflow.plans.requests`)
whose lines are in the landing tables.  Store roots in a request may be
relative; they are resolved against a ``store_base`` folder.

* :func:`train_and_validate` -- parse training and validation files strictly,
  fit the four models, report validation accuracy, replace the store.
* :func:`score_saved_model` -- load one stored model chosen by a type number,
  score a labelled file and report its count and accuracy.
* :func:`run_job_requests` -- run every submitted request in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.functions.parsing import DEFAULT_WIDTH, parse_model_type
from gradeflow.operators import ingest, metrics
from gradeflow.operators.store import (
    MODEL_KINDS,
    MODEL_TYPES,
    NAIVE_BAYES,
    copy_model,
    describe_model_store,
    kind_for_type,
    model_path,
)
from gradeflow.plans.modeling import (
    ModelSet,
    fit_model_set,
    held_set,
    load_for_prediction,
    predict_kind,
    prediction_column,
    score_with,
)
from gradeflow.plans.requests import TRAIN, check_job_requests, train_request_outcomes
from gradeflow.session import input_signature, new_run_dir, path_exists
from gradeflow.sources.landing import (
    delivered_files,
    path_matches,
    lines_for_files,
    lines_of_files,
    raw_lines,
)
from gradeflow.sources.tables import JOB_REQUESTS, SAMPLE_FILES, SAMPLE_LINES, read_table, table_path

# The master training file every lab's models are compared against.
MASTER_TRAINING_FILE = "landing/lab-central/train/master/graded-master.csv"

REPORT_SCHEMA = "model string, n bigint, correct bigint, accuracy double"


class JobFailed(RuntimeError):
    """A request that cannot run: bad arguments, no files, or a bad line."""


class UsageError(JobFailed):
    """Fewer arguments than the job needs."""


def resolve_store_root(arg: str, store_base: str | None) -> str:
    """Absolute paths and URIs stay as they are; others go under ``store_base``."""
    if store_base is None or arg.startswith("/") or "://" in arg:
        return arg
    return f"{store_base.rstrip('/')}/{arg}"


def _materialize(df: DataFrame) -> int:
    """Persist and count, turning a bad-line failure into :class:`JobFailed`."""
    df.persist()
    try:
        return df.count()
    except PySparkException as err:
        df.unpersist()
        if "USER_RAISED_EXCEPTION" in str(err):
            first = str(err).split("SQLSTATE")[0].strip()
            raise JobFailed(first) from err
        raise


def files_for(spark: SparkSession, tables_dir: str, paths: str | list[str]) -> DataFrame:
    """Delivered files named by one or more path arguments; fails if any
    argument names no file.  All arguments are matched in one filter and
    checked in one small aggregate."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    catalogue = delivered_files(spark, tables_dir).select("file_id", "path")
    matches = [path_matches(F.col("path"), p) for p in paths]
    selected = catalogue.where(reduce(lambda a, b: a | b, matches))
    found = selected.agg(
        *[F.max(m.cast("int")).alias(f"m{i}") for i, m in enumerate(matches)]
    ).first()
    missing = [p for i, p in enumerate(paths) if not found[f"m{i}"]]
    if missing:
        raise JobFailed(f"path matches no delivered file: {missing[0]}")
    return selected.select("file_id")


def parsed_records(
    spark: SparkSession, tables_dir: str, paths: str | list[str], width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Strictly parsed records (``x`` renamed ``features``) of the named files,
    persisted; raises :class:`JobFailed` on a bad line."""
    return records_of_files(spark, tables_dir, files_for(spark, tables_dir, paths), width)


_TEXT_SETS: dict = {}


def text_model_set(
    spark: SparkSession,
    tables_dir: str,
    train_paths: str | list[str],
    train: DataFrame,
    kinds: tuple[str, ...] = MODEL_KINDS,
    width: int = DEFAULT_WIDTH,
) -> ModelSet:
    """Models fitted on parsed training text, fitted once per input version."""
    key = (
        spark.sparkContext.applicationId,
        input_signature(spark, table_path(tables_dir, SAMPLE_LINES)),
        input_signature(spark, table_path(tables_dir, SAMPLE_FILES)),
        tuple([train_paths] if isinstance(train_paths, str) else train_paths),
        width,
    )
    entry = held_set(_TEXT_SETS, key, width)
    missing = tuple(k for k in kinds if k not in entry.models)
    if missing:
        entry.models.update(fit_model_set(train, width, missing).models)
    return entry


def _report(spark: SparkSession, scored: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    report = metrics.compare_models(scored, {k: prediction_column(k) for k in kinds})
    return spark.createDataFrame(report.collect(), REPORT_SCHEMA)


def train_and_validate(
    spark: SparkSession,
    tables_dir: str,
    argv: list[str],
    store_base: str | None = None,
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """The trainer: ``argv = [train_path, validation_path, store_root, ...]``.

    Both file sets are parsed strictly first, so a bad line fails the job
    before anything is fitted or written.  Each model folder of the store is
    then replaced and the report computed.
    """
    if len(argv) < 3:
        raise UsageError("usage: train_path validation_path store_root")
    train_path, validation_path, store_arg = argv[0], argv[1], argv[2]
    store_root = resolve_store_root(store_arg, store_base)
    with held_records(spark, tables_dir, [train_path, validation_path], width) as (train, validation):
        model_set = text_model_set(spark, tables_dir, train_path, train, MODEL_KINDS, width)
        return store_and_report(spark, model_set, validation, store_root)


def store_and_report(
    spark: SparkSession, model_set: ModelSet, validation: DataFrame, store_root: str
) -> DataFrame:
    """Replace the store's model folders and report each model's accuracy."""
    model_set.write_store(spark, store_root)
    return _report(spark, score_with(spark, model_set, validation), MODEL_KINDS)


@contextmanager
def held_records(spark: SparkSession, tables_dir: str, paths: list[str | list[str]], width: int) -> Iterator[list[DataFrame]]:
    """Parsed records of each path, which are released in the end, whatever fails in between."""
    with ExitStack() as held:
        records = []
        for path in paths:
            records.append(parsed_records(spark, tables_dir, path, width))
            held.callback(records[-1].unpersist)
        yield records


def score_saved_model(
    spark: SparkSession,
    tables_dir: str,
    argv: list[str],
    store_base: str | None = None,
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """The scorer: ``argv = [model_type, store_root, test_path]``.

    Returns one row ``model, n, correct, accuracy`` where ``n`` is the number
    of kept lines of the test files (all of which must parse).
    """
    if len(argv) < 3:
        raise UsageError("usage: model_type store_root test_path")
    root = resolve_store_root(argv[1], store_base)
    kind = stored_kind(spark, argv[0], root)
    return score_records(spark, kind, root, parsed_records(spark, tables_dir, argv[2], width))


def stored_kind(spark: SparkSession, model_type_arg: str, root: str) -> str:
    """The model kind that a type argument selects; fails unless the store holds it."""
    model_type = parse_model_type(model_type_arg)
    if model_type is None:
        raise JobFailed(f"model type is not an integer: {model_type_arg!r}")
    kind = kind_for_type(model_type)
    if not path_exists(spark, model_path(root, kind)):
        raise JobFailed(f"no stored model at {model_path(root, kind)}")
    return kind


def score_records(spark: SparkSession, kind: str, root: str, records: DataFrame) -> DataFrame:
    """Count and accuracy of one stored model on persisted records, which are released."""
    try:
        model = load_for_prediction(spark, kind, root)
        scored = predict_kind(spark, kind, model, records, "prediction")
        counts = metrics.accuracy(scored).collect()[0]
    finally:
        records.unpersist()
    return spark.createDataFrame(
        [(kind, counts["n"], counts["correct"], counts["accuracy"])], REPORT_SCHEMA
    )


RUN_SCHEMA = "request_id bigint, kind string, status string, model string, n bigint, accuracy double"


def run_job_requests(
    spark: SparkSession, tables_dir: str, store_base: str | None = None,
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Run every submitted request in submission order; one outcome row each.

    Requests with fewer than 3 arguments do nothing (``usage``).  A failed
    train request leaves its store as it was.  A score request needs a store
    root written by an earlier successful train request.  Training runs that
    follow each other on the same unchanged files share one fit.
    """
    store_base = store_base or new_run_dir(spark, "stores")
    requests = read_table(spark, tables_dir, JOB_REQUESTS).orderBy("submitted_at", "request_id")
    written: set[str] = set()
    rows = []
    for req in requests.toLocalIterator():
        argv = list(req["argv"])
        rid, kind = req["request_id"], req["kind"]
        if len(argv) < 3:
            rows.append((rid, kind, "usage", None, None, None))
            continue
        try:
            if kind == TRAIN:
                report = train_and_validate(spark, tables_dir, argv, store_base, width).collect()
                written.add(argv[2])
                accs = [r["accuracy"] for r in report if r["accuracy"] is not None]
                rows.append((rid, kind, "ok", None, report[0]["n"], max(accs) if accs else None))
            else:
                if argv[1] not in written:
                    raise JobFailed(f"store {argv[1]} was never written by a successful run")
                result = score_saved_model(spark, tables_dir, argv, store_base, width).collect()[0]
                rows.append((rid, kind, "ok", result["model"], result["n"], result["accuracy"]))
        except JobFailed:
            rows.append((rid, kind, "failed", None, None, None))
    return spark.createDataFrame(rows, RUN_SCHEMA)


def records_of_files(
    spark: SparkSession, tables_dir: str, files: DataFrame, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Strictly parsed records (``features``) of the files in ``files``,
    persisted; raises :class:`JobFailed` on a bad line."""
    return persisted_records(lines_for_files(spark, tables_dir, files.select("file_id")), width)


def persisted_records(lines: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Strictly parsed records (``features``) of ``lines``, persisted; raises
    :class:`JobFailed` on a bad line."""
    records = ingest.parse_graded_lines(lines, width).withColumnRenamed("x", "features")
    _materialize(records)
    return records


def naive_bayes_text_accuracy(
    spark: SparkSession,
    tables_dir: str,
    train_paths: str | list[str],
    validation_paths: str | list[str],
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Fit naive Bayes on parsed training text; exact accuracy on validation
    text.  One row: ``train_n, labels, n, correct, accuracy``."""
    with held_records(spark, tables_dir, [train_paths, validation_paths], width) as (train, validation):
        nb = text_model_set(spark, tables_dir, train_paths, train, (NAIVE_BAYES,), width)[NAIVE_BAYES]
        counts = metrics.accuracy(nb.transform(validation)).collect()[0]
    return spark.createDataFrame(
        [(sum(nb.counts), len(nb.labels), counts["n"], counts["correct"], counts["accuracy"])],
        "train_n bigint, labels int, n bigint, correct bigint, accuracy double",
    )


def naive_bayes_first_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of naive Bayes on the files of the earliest train request that succeeds."""
    argv = first_successful_train(spark, tables_dir)
    if argv is None:
        raise JobFailed("no train request succeeds")
    return naive_bayes_text_accuracy(spark, tables_dir, argv[0], argv[1])


def accuracy_by_file(
    spark: SparkSession, tables_dir: str, train_path: str = MASTER_TRAINING_FILE,
    role: str = "test", width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Score every file with ``role`` using naive Bayes fitted on
    ``train_path``; a file with any bad kept line is reported ``bad``."""
    train = parsed_records(spark, tables_dir, train_path, width)
    try:
        nb = text_model_set(spark, tables_dir, train_path, train, (NAIVE_BAYES,), width)[NAIVE_BAYES]
    finally:
        train.unpersist()
    files = delivered_files(spark, tables_dir).where(F.col("role") == role).select("file_id", "lab")
    lines = lines_of_files(raw_lines(spark, tables_dir), files)
    good = F.col("reason").isNull()
    scored = nb.transform(ingest.classify_lines(lines, width), "x")
    # Copies of a line are identical: deduplicate only its id and outcome.
    per_line = scored.select(
        "file_id", "line_id", good.alias("good"),
        (good & (F.col("prediction") == F.col("label"))).alias("hit"),
    ).distinct()
    per_file = per_line.groupBy("file_id").agg(
        F.count_if(~F.col("good")).alias("bad_lines"),
        F.count_if("good").alias("records"),
        F.count_if("hit").alias("hits"),
    )
    joined = files.join(per_file, "file_id", "left")
    bad = F.coalesce(F.col("bad_lines"), F.lit(0)) > 0
    n = F.coalesce(F.col("records"), F.lit(0))
    return joined.select(
        "file_id",
        "lab",
        F.when(bad, "bad").otherwise("ok").alias("status"),
        F.when(~bad, n).cast("bigint").alias("n"),
        F.when(~bad, F.coalesce(F.col("hits"), F.lit(0))).cast("bigint").alias("correct"),
        F.when(~bad & (n > 0), F.col("hits") / n).alias("accuracy"),
    )


def first_successful_train(spark: SparkSession, tables_dir: str) -> list[str] | None:
    """Arguments of the earliest train request whose run would succeed."""
    ok = train_request_outcomes(spark, tables_dir).where("ok").orderBy("submitted_at", "request_id")
    first = ok.select("argv").first()
    return list(first["argv"]) if first else None


def promote_best_model(
    spark: SparkSession,
    report: DataFrame,
    store_root: str,
    serving_root: str,
) -> DataFrame:
    """Copy the most accurate model of a run from its store to a serving
    root (replacing what was there); the store is left unchanged."""
    best = metrics.select_best_model(report).collect()
    if not best:
        raise JobFailed("the report has no models")
    kind, acc = best[0]["model"], best[0]["accuracy"]
    source, target = model_path(store_root, kind), model_path(serving_root, kind)
    copy_model(spark, kind, source, target)
    return spark.createDataFrame(
        [(kind, acc, source, target, MODEL_TYPES[kind])],
        "model string, accuracy double, source string, target string, model_type int",
    )


def train_and_promote(spark: SparkSession, tables_dir: str, serving_root: str | None = None) -> DataFrame:
    """Run the earliest train request that succeeds and promote its best model."""
    argv = first_successful_train(spark, tables_dir)
    if argv is None:
        raise JobFailed("no train request succeeds")
    base = new_run_dir(spark, "stores")
    report = train_and_validate(spark, tables_dir, argv, base)
    serving_root = serving_root or new_run_dir(spark, "serving")
    return promote_best_model(spark, report, resolve_store_root(argv[2], base), serving_root)


def describe_readable(spark: SparkSession, store_root: str) -> DataFrame:
    """``folder, model, num_features, readable`` for each model folder."""
    described = describe_model_store(spark, store_root)
    return described.select("folder", "model", "num_features", F.lit(True).alias("readable"))


def retrain(
    spark: SparkSession, tables_dir: str, argv: list[str], store_base: str | None = None
) -> DataFrame:
    """Rerun a train request from the start (e.g. after a stopped run): every
    model folder is rewritten, partial folders included, and other files
    under the root are kept.  Returns what the store then holds."""
    train_and_validate(spark, tables_dir, argv, store_base)
    return describe_readable(spark, resolve_store_root(argv[2], store_base))


def train_first_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trainer run for the earliest train request that succeeds."""
    argv = first_successful_train(spark, tables_dir)
    if argv is None:
        raise JobFailed("no train request succeeds")
    return train_and_validate(spark, tables_dir, argv, new_run_dir(spark, "stores"))


def score_first_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the earliest successful train request into a store, then run the first
    score request for that store that should succeed.

    Without such a request, naive Bayes scores the validation files of the training
    run.  The request is chosen beforehand; if it fails, so does the job.
    """
    argv = first_successful_train(spark, tables_dir)
    if argv is None:
        raise JobFailed("no train request succeeds")
    base = new_run_dir(spark, "stores")
    train_and_validate(spark, tables_dir, argv, base)
    sound = check_job_requests(spark, tables_dir).where("kind = 'score' and status = 'ok'").select("request_id")
    chosen = (
        read_table(spark, tables_dir, JOB_REQUESTS).join(sound, "request_id", "left_semi")
        .where(F.try_element_at(F.col("argv"), F.lit(2)) == argv[2])
        .orderBy("submitted_at", "request_id").select("argv").first()
    )
    return score_saved_model(spark, tables_dir, list(chosen["argv"]) if chosen else ["1", argv[2], argv[1]], base)
