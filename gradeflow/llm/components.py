"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeflow.llm.tables import keep


def _to_least(links: DataFrame) -> DataFrame:
    """Link every neighbour ``b`` of a node ``a``, and ``a`` itself, to their least one."""
    return links.withColumn("m", F.least("a", F.min("b").over(Window.partitionBy("a"))))


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (least id reachable) of every node that has a link.

    ``links`` has two long columns, ``a`` and ``b``, in any order and with any
    repeats; rows with a null or with equal ends count for nothing.  Each round
    hangs all neighbours of a node on the least of them, seen first from above and
    then from below, until only stars are left: about as many rounds as the
    logarithm of the longest chain.  A node's links are looked through by one task,
    which may spill them.
    """
    links = keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .where("a is not null and b is not null and a <> b").distinct(), "links")
    before = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        above = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        below = _to_least(above)
        links = keep(below.select("a", F.col("m").alias("b")).unionByName(
            below.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct(), "links")
