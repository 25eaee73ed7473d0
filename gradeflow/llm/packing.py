"""Pack tokenized documents into sequences of a fixed length, with little padding.

Best fit puts each piece into the open sequence whose gap is the smallest that
still holds it.  Pieces and gaps are integers up to the sequence length, so all
pieces of one length, and all sequences with one gap, are interchangeable.  The
rounds therefore work on sorted runs (length, how many) and (gap, how many):
in each round the longest unplaced run takes its successor among the gaps, ties
between equal pieces are settled by their rank, and the filled sequences return
with a smaller gap.  There are at most as many runs as there are lengths,
whatever the number of documents; ranks and places of the single pieces are
worked out by Spark.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeflow.llm.tables import keep, parts
from gradeflow.llm.tokens import text_encoder
from gradeflow.llm.words import slices

PIECES = "doc_id long, piece int, start long, length long, ids binary"
PLACES = "length long, first long, last long, sequence long, each long, place long"
#: Bytes of text that are encoded at a time.
AT_A_TIME = 4 << 20


def tokenize_pieces(documents: DataFrame, tokenizer_path: str, max_tokens: int = 4096,
                    end_id: int = 1) -> DataFrame:
    """Token ids of every text plus ``end_id``, cut after each ``max_tokens``.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length`` and ``ids`` (unsigned little-endian 32-bit).
    A null text counts as empty: its one piece is the end id.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = file.read()
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = text_encoder(vocabulary)
        for batch in batches:
            for lo, hi in slices(batch.column(1), AT_A_TIME):
                rows = [[], [], [], [], []]
                texts = batch.column(1).slice(lo, hi - lo).fill_null("").to_pylist()
                for doc, found in zip(batch.column(0)[lo:hi].to_pylist(), ids_of(texts), strict=True):
                    ids = found + end
                    for piece, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                        part = ids[at:at + 4 * max_tokens]
                        for column, value in zip(rows, (doc, piece, at // 4, len(part) // 4, part), strict=True):
                            column.append(value)
                yield _pieces(rows)

    return documents.select("doc_id", "text").mapInArrow(encode, PIECES)


def _pieces(rows: list[list]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(rows, kinds, strict=True)],
                                      ["doc_id", "piece", "start", "length", "ids"])


def plan_places(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit over runs: where the pieces of each length go.

    Each row says that the pieces of ``length`` with ranks ``first`` to ``last``
    fill sequences from ``sequence`` on, ``each`` per sequence, from ``place`` in
    the sequence.
    """
    gaps: list[int] = []
    runs: dict[int, list[tuple[int, int]]] = {}
    places, sequences = [], 0

    def open_run(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in runs:
                runs[gap] = []
                insort(gaps, gap)
            runs[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            gap = gaps[at] if at < len(gaps) else capacity
            each = min(gap // length, left)
            if at < len(gaps):
                first, n = runs[gap].pop()
                if not runs[gap]:
                    del runs[gap], gaps[at]
            else:
                first, n = sequences, left // each
                sequences += n
            used = min(n, left // each)
            places.append((length, rank, rank + used * each - 1, first, each, capacity - gap))
            open_run(gap, first + used, n - used)
            open_run(gap - each * length, first, used)
            rank, left = rank + used * each, left - used * each
    return places


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    Lengths must lie between 1 and ``capacity``.  Every sequence is filled from 0
    without holes.  An empty table gives an empty table.  ``pieces`` should be a
    stored table, as it is read twice.  Repeated and missing ids are pieces like others.
    """
    spark = pieces.sparkSession
    blocks = max(parts(pieces, 4), int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Rows that share an id are told apart by their other columns, so ranks are the same when a task is repeated.
    order = ["doc_id", "piece", *(c for c in pieces.columns if c not in ("doc_id", "piece", "length"))]
    pieces = pieces.withColumn("_block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    counts = keep(pieces.groupBy("length", "_block").agg(F.count("*").alias("_n")), "length-counts")
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    if totals and not 1 <= min(totals) <= max(totals) <= capacity:
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    places = spark.createDataFrame(plan_places(totals, capacity), PLACES).withColumnRenamed("length", "_length")
    ranked = (
        pieces
        .withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_block").orderBy(*order)) - 1)
        .join(counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"),
              ["length", "_block"])
        .withColumn("_rank", F.col("_rank") + F.col("_before"))
    )
    nth = F.col("_rank") - F.col("first")
    # The places are runs of lengths: their number is bounded by the capacity, not by the pieces.
    return (
        ranked.join(F.broadcast(places), (F.col("length") == F.col("_length")) & F.col("_rank").between(F.col("first"), F.col("last")))
        .select(*[c for c in pieces.columns if c != "_block"],
                (F.col("sequence") + F.floor(nth / F.col("each"))).cast("long").alias("sequence_id"),
                (F.col("place") + nth % F.col("each") * F.col("length")).cast("long").alias("offset"))
    )


def packed_sequences(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``doc_ids``, ``n_tokens`` and ``ids``.

    ``pieces`` is a stored table of ``tokenize_pieces``.  ``ids`` holds the token ids
    of a sequence's pieces in order, as unsigned little-endian 32-bit numbers.  A
    sequence gathers at most ``capacity`` tokens.
    """
    # Missing ids would be skipped as list entries, but not inside a struct.
    inner = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        pack(pieces.select("doc_id", "piece", "length", "ids"), capacity).groupBy("sequence_id")
        .agg(inner.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select("sequence_id", F.col("pieces.doc_id").alias("doc_ids"), "n_tokens",
                F.aggregate("pieces.ids", F.lit(b""), lambda before, ids: F.concat(before, ids)).alias("ids"))
    )
