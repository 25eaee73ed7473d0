"""Lines of delivered files, from the landing tables or from real text files.

A *Lines* frame has one row per line: ``line_id``, ``file_id``, ``line_no``,
``value`` (and ``received_at`` when known).  Two sources produce it:

* the landing tables (``sample_lines`` joined to ``sample_files``), where every
  delivered file is already ingested line by line, and
* plain delimited text files read with ``spark.read.text``.

Replayed copies of a line share its ``line_id`` and are identical, so they
collapse to one row.  A single trailing carriage return belongs to the line
break and is removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.functions.parsing import strip_line_break
from gradeflow.sources.tables import SAMPLE_FILES, SAMPLE_LINES, read_table


def distinct_lines(sample_lines: DataFrame) -> DataFrame:
    """Collapse replayed copies (equal ``line_id``) and drop the trailing CR.

    Copies are equal in every column, so whole rows are compared: that hashes
    without sorting, lets filters on the text run first, and spreads a file that
    holds a large share of all lines evenly over the tasks.
    """
    return sample_lines.distinct().withColumn(
        "value", strip_line_break(F.col("value"))
    )


def landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All distinct lines of all delivered files."""
    return distinct_lines(read_table(spark, tables_dir, SAMPLE_LINES))


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All delivered lines, replayed copies included, trailing CR removed.

    Per-file reports start from these: they derive small per-line columns on
    the map side and deduplicate only those (copies are identical, so any
    column derived from a line is equal across its copies), which shuffles a
    few bytes per line instead of the line text.
    """
    return read_table(spark, tables_dir, SAMPLE_LINES).withColumn(
        "value", strip_line_break(F.col("value"))
    )


def delivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SAMPLE_FILES)


def scan_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with the path of its file and its position in it."""
    files = delivered_files(spark, tables_dir).select("file_id", "path")
    return landed_lines(spark, tables_dir).join(files, "file_id", "left").select(
        "line_id", "path", "line_no", "value"
    )


def path_matches(file_path: Column, requested: str | Column) -> Column:
    """A requested path ending in ``/`` names every file under it; any other
    path names exactly one file.  Matching is exact and case-sensitive."""
    requested = F.lit(requested) if isinstance(requested, str) else requested
    return F.when(requested.endswith("/"), file_path.startswith(requested)).otherwise(
        file_path == requested
    )


def files_for_path(files: DataFrame, requested: str) -> DataFrame:
    """Rows of the file catalogue named by one path argument."""
    return files.where(path_matches(F.col("path"), requested))


def lines_of_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines whose file is in ``files`` (a left-semi join on ``file_id``)."""
    return lines.join(files.select("file_id"), "file_id", "left_semi")


def lines_for_files(spark: SparkSession, tables_dir: str, files: DataFrame) -> DataFrame:
    """Distinct lines of the given files; the file filter runs before the
    dedup shuffle so only the selected files' lines are shuffled."""
    raw = read_table(spark, tables_dir, SAMPLE_LINES)
    return distinct_lines(lines_of_files(raw, files))


def lines_for_path(spark: SparkSession, tables_dir: str, requested: str) -> DataFrame:
    """Distinct lines of the delivered files one path argument names."""
    files = files_for_path(delivered_files(spark, tables_dir), requested)
    return lines_for_files(spark, tables_dir, files)


def lines_from_text_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of real delimited text files, in the Lines shape.

    A folder stands for all files under it.  ``file_id`` is a hash of the file's
    path; text files carry no line numbers, so ``line_no`` is null and ``line_id``
    is a unique id for the run.
    """
    raw = spark.read.text(paths, recursiveFileLookup=True).select(
        "value", F.col("_metadata.file_path").alias("path")
    )
    return raw.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.xxhash64("path").alias("file_id"),
        F.lit(None).cast("bigint").alias("line_no"),
        strip_line_break(F.col("value")).alias("value"),
        "path",
    )
