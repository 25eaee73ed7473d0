"""Writing delivered files as text, each at its own path."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame

from gradeflow.session import list_children, new_run_dir


def write_text_files(lines: DataFrame, paths: DataFrame, folder: str) -> None:
    """Write ``path``, ``line_no`` and ``value`` as text at each path under ``folder``.

    Lines are in the order of ``line_no``.  A large file is written by several tasks,
    so each path becomes a folder of parts that Spark reads as one file.  Each
    ``path`` of ``paths`` without lines becomes an empty file.  Nothing may lie at the paths yet.
    """
    spark = lines.sparkSession
    staged = new_run_dir(spark, "staged-files")
    (
        lines.repartitionByRange("path", "line_no").sortWithinPartitions("path", "line_no")
        .select("path", "value").write.partitionBy("path").text(staged)
    )
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(staged).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for child in list_children(spark, staged):
        if child.startswith("path="):
            target = path(f"{folder}/{unquote(child.removeprefix('path='))}")
            fs.mkdirs(target.getParent())
            if fs.exists(target) or not fs.rename(path(path(staged), child), target):
                raise OSError(f"could not write {target}")
    for row in paths.select("path").distinct().join(lines.select("path"), "path", "left_anti").toLocalIterator():
        fs.create(path(f"{folder}/{row['path']}"), False).close()
