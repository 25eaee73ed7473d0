"""Whiten vectors: turn them onto their main directions and give each the variance 1.

The centred vectors become the rows of a distributed block matrix.  Its transpose
times itself is their scatter, a small square matrix whose eigenvectors are found in
one place; the block matrix times the scaled eigenvectors gives the whitened rows.
All of it runs in the JVM.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.tables import keep, numbered

#: Rows and columns of a block, and blocks that one task multiplies at a time.
BLOCK, BLOCKS_PER_TASK = 1024, 8
#: Directions whose variance is less than this share of the greatest have none.
NO_VARIANCE = 1e-13


def whole_steps(vector: Column, per_unit: int = 64, offset: int = 1_000_000) -> Column:
    """Components as whole numbers, ``floor(per_unit * c) + offset``.

    Null for a null vector and for one with a null, non-finite or astronomic (over 2^52 steps) component.
    """
    steps = F.transform(vector, lambda c: F.lit(float(per_unit)) * c.cast("double"))
    fine = F.forall(steps, lambda c: F.coalesce(F.abs(c) < 2.0 ** 52, F.lit(False)))
    return F.when(fine, F.transform(steps, lambda c: F.floor(c).cast("long") + offset))


def _product(left: BlockMatrix, right: BlockMatrix, tasks: int) -> BlockMatrix:
    """``left`` times ``right``; ``tasks`` deal out a long sum over their common side."""
    product = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock)


def _scatter(rows: BlockMatrix, n: int) -> np.ndarray:
    """Mean outer product of the rows."""
    tasks = -(-n // (BLOCK * BLOCKS_PER_TASK))
    return _product(rows.transpose(), rows, tasks).toLocalMatrix().toArray() / n


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Whitened vectors: one row per vector and component (numbered from 1 by falling variance).

    ``vectors`` has ``vec_id`` and ``x``, an array of whole numbers; other columns are
    ignored.  Rows with a null ``x``, a null in it, or another length than most
    (ties: the greater length) are left out; repeated rows and rows without an id count
    one by one.  No rows give no rows.

    Columns: ``vec_id``, ``component``, ``n`` (vectors), ``deviation`` (sum of squares of
    n times the distance from the mean, exact; null if beyond a long), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error`` (how far the
    covariance of ``whitened`` is from the identity, at most).  A component without
    variance has a null ``whitened``; without any variance, ``explained`` is null, too.
    """
    spark = vectors.sparkSession
    usable = vectors.where(F.col("x").isNotNull() & ~F.exists("x", F.isnull)).select("vec_id", F.col("x").cast("array<long>").alias("x"))
    lengths = usable.where(F.size("x") > 0).groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if lengths is None:
        return spark.createDataFrame([], schema)
    width, n = lengths
    placed = numbered(usable.where(F.size("x") == width), "row")
    totals = placed.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
    sums = F.lit([int(r["total"]) for r in totals])

    centred = F.zip_with("x", sums, lambda x, s: x - (s / F.lit(float(n))))
    framed = MLUtils.convertVectorColumnsFromML(placed.select(F.col("row").alias("index"), array_to_vector(centred).alias("vector")), "vector")
    rows = IndexedRowMatrix(framed, n, width).toBlockMatrix(BLOCK, BLOCK)
    covariance = _scatter(rows, n)
    values, directions = np.linalg.eigh(covariance)
    values, directions = np.maximum(values[::-1], 0.0), directions[:, ::-1]
    shown = min(components, width)
    varied = int((values[:shown] > NO_VARIANCE * max(values[0], np.finfo(float).tiny)).sum())
    explained = [float(v / values.sum()) if values.sum() else None for v in values[:shown]]

    ends = placed.select("vec_id", "row", _deviation(F.col("x"), sums, n).alias("deviation"))
    if varied:
        scale = directions[:, :varied] / np.sqrt(values[:varied])
        turned = _product(rows, _in_blocks(spark, scale), 1)
        error = float(np.abs(_scatter(turned, n) - np.eye(varied)).max())
        found = callMLlibFunc("getIndexedRows", turned.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
        ends = ends.join(found.select(F.col("index").alias("row"), vector_to_array("vector").alias("found")), "row")
    else:
        error = None
        ends = ends.withColumn("found", F.array().cast("array<double>"))
    shares = F.lit(0) if not shown else F.array(*[F.lit(e).cast("double") for e in explained])
    return keep(ends, "whitened").select("vec_id", "deviation", "found", F.posexplode(shares).alias("at", "explained")).select(
        F.col("vec_id").cast("long").alias("vec_id"), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        F.get("found", F.col("at")).alias("whitened"), "explained", F.lit(error).cast("double").alias("identity_error"))


def _deviation(x: Column, sums: Column, n: int) -> Column:
    far = F.zip_with(x, sums, lambda c, s: F.try_subtract(F.try_multiply(c, F.lit(n).cast("long")), s))
    return F.aggregate(far, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))


def _in_blocks(spark, matrix: np.ndarray) -> BlockMatrix:
    """A small matrix, cut into blocks to fit the vectors' blocks."""
    cut = [((i // BLOCK, j // BLOCK), matrix[i:i + BLOCK, j:j + BLOCK]) for i in range(0, matrix.shape[0], BLOCK) for j in range(0, matrix.shape[1], BLOCK)]
    blocks = [(at, Matrices.dense(*part.shape, part.ravel(order="F"))) for at, part in cut]
    return BlockMatrix(spark.sparkContext.parallelize(blocks, len(blocks)), BLOCK, BLOCK, *matrix.shape)
