"""Near-duplicate vectors by sorted projection passes.

In each pass every vector gets a code of random hashes, one bit per hyperplane, and
the vectors of one label are put in the order of their codes.  Similar vectors
agree on most bits, so they stand close together; each vector is compared with its
neighbours, those that share the leading bits.  The number of leading bits keeps
neighbourhoods small, and the number of passes makes up for pairs that a plane
parts.  Equal vectors count as one with a weight.

Neighbourhoods that are large all the same are cut into blocks, and every pair of
blocks is a piece of work of its own, so the result doesn't depend on their size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradeflow.llm.components import components
from gradeflow.llm.tables import keep

#: Rows that a neighbourhood should have at most, and that a block has.
NEIGHBOURS = 2048
#: Chance that a pair at the wanted similarity is parted in every pass.
MISSED = 1e-5


def passes_for(largest: int, cosine: float) -> tuple[int, int]:
    """Leading bits and passes for a label of ``largest`` vectors."""
    bits = max(0, math.ceil(math.log2(max(1, largest) / NEIGHBOURS)))
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, 1 if not bits else math.ceil(math.log(MISSED) / math.log(1 - together))


def _neighbours(matrix: np.ndarray, codes: np.ndarray, step: int, weights: np.ndarray, side: np.ndarray,
                cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Weight of the links of each row, and the least row it hangs together with.

    ``side`` tells the blocks of a pair of blocks apart (all zero within one block);
    links that an earlier pass has seen already count for nothing.
    """
    n, part = np.zeros(len(matrix), np.int64), np.arange(len(matrix))
    two = side.any()
    for lo in range(0, len(matrix), 256):
        near = matrix[lo:lo + 256] @ matrix.T >= cosine
        near &= (side[lo:lo + 256, None] != side) if two else True
        a, b = np.nonzero(near)
        a, b = a[a + lo != b] + lo, b[a + lo != b]
        new = ~(codes[a, :step] == codes[b, :step]).any(1) if step else np.ones(len(a), bool)
        n += np.bincount(a[new], weights[b[new]], len(matrix)).astype(np.int64)
        # Every link that joins two parts is applied at once, so no list of pairs is kept.
        while len(a) and (part[a] != part[b]).any():
            low = np.minimum(part[a], part[b])
            np.minimum.at(part, part[a], low)
            np.minimum.at(part, part[b], low)
            part = part[part]
    while (part != part[part]).any():
        part = part[part]
    return n, part


def _compare(cosine: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def done() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks()
            matrix = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
            matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
            ids, low = rows["vec_id"].to_numpy(), rows["low"][0].as_py()
            side = (rows["own"].to_numpy() != low).astype(np.int8)
            if rows["high"][0].as_py() != low and not side.any() or len(ids) < 2:
                n, part = np.zeros(len(ids), np.int64), np.arange(len(ids))
            else:
                n, part = _neighbours(matrix, np.stack(rows["codes"].to_numpy()), rows["step"][0].as_py(), rows["copies"].to_numpy(), side, cosine)
            some = (n > 0) | (part != np.arange(len(ids)))
            return pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(n[some]), pa.array(ids[part[some]])], ["vec_id", "n", "near"])

        last = None
        for batch in batches:
            keys = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
            for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
                if hi > lo:
                    if held and keys[lo] != last:
                        yield done()
                        held.clear()
                    last = keys[lo]
                    held.append(batch.slice(lo, hi - lo))
        if held:
            yield done()
    return compare


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = 0.98, seed: int = 11) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every vector.

    Vectors are linked when their labels are equal and their cosine is at least
    ``cosine``.  A null label, and a vector that is null, empty, zero or holds a null
    or non-finite component, links with nothing.  All vectors must have one length.
    """
    whole = (F.col("label").isNotNull() & (F.size("embedding") > 0)
             & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0))
    rows = keep(embeddings.select("vec_id", "label", "embedding", F.coalesce(whole, F.lit(False)).alias("whole")), "vectors")
    distinct = keep(rows.where("whole").groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct-vectors")
    largest = distinct.groupBy("label").count().agg(F.max("count"), F.first("label")).first()[0] or 0
    bits, passes = passes_for(largest, cosine)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = None
        for batch in batches:
            if len(batch):
                matrix = np.stack(batch.column("embedding").to_numpy(zero_copy_only=False)).astype(np.float64)
                if planes is None:
                    planes = np.random.default_rng(seed).normal(size=(matrix.shape[1], passes * bits))
                signs = (matrix @ planes > 0).reshape(len(matrix), passes, bits)
                codes = (signs * (1 << np.arange(bits)[::-1])).sum(2).astype(np.int64)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(codes), pa.list_(pa.int64()))], [*batch.schema.names, "codes"])

    coded = distinct.mapInArrow(code, T.StructType([*distinct.schema.fields, T.StructField("codes", T.ArrayType(T.LongType()))]))
    placed = keep(coded.select("*", F.posexplode("codes").alias("step", "code")), "coded-vectors")
    place = ["label", "step", "code"]
    sizes = placed.groupBy(*place).agg(F.ceil(F.count("*") / NEIGHBOURS).alias("blocks"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    work = (placed.join(sizes, place).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select(*place, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "vec_id", "copies", "embedding", "codes")
            .select(F.xxhash64(*place, "low", "high").alias("work"), "*"))
    found = keep(work.repartition("work").sortWithinPartitions("work").mapInArrow(_compare(cosine), "vec_id long, n long, near long"), "near-vectors")
    parts = components(found.select(F.col("vec_id").alias("a"), F.col("near").alias("b")))
    totals = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    groups = (distinct.withColumnRenamed("vec_id", "id").join(parts, "id", "left").join(totals.withColumnRenamed("vec_id", "id"), "id", "left")
              .select("label", "embedding", F.lit(True).alias("whole"), (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    return rows.join(groups, ["label", "embedding", "whole"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
