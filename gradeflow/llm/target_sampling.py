"""Draw the documents that are most like a target set, with chance.

Each document's words fall into hashed buckets.  A bucket gains as much as it is more
common in the target texts than in the documents; a document weighs the mean gain of
its words.  Random (Gumbel) noise on the weight and a cut at the highest scores draw
documents without replacement, in proportion to the exponential of their weights.

Counts and weights are worked out on arrays, a batch of texts at a time.  The cut is
found without sorting all documents: a quantile sketch proposes a bracket of scores,
exact counts outside it prove that the cut lies inside or widen it, and only the
bracket is sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.tables import keep, numbered
from gradeflow.llm.words import LONG_WORD, slices, text_bytes

BUCKETS = 10_000
#: Weights and noise are whole thousandths.
UNIT = 1000
#: Half the share of documents that the first bracket holds; each widening takes four times as much.
BRACKET = 0.005
_LONGS = "doc_id long, n_features long, n_words long, weight long"

_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _crc_table() -> np.ndarray:
    """Table of the usual CRC-32 (reflected polynomial EDB88320)."""
    value = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        value = np.where(value & 1, np.uint32(0xEDB88320), np.uint32(0)) ^ (value >> np.uint32(1))
    return value


_CRC = _crc_table()


def crc32_of_runs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of many runs of bytes at once, one byte of each at a time; long runs are rare and go one by one."""
    out = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    short = np.where(lengths > LONG_WORD, 0, lengths)
    order = np.argsort(-short, kind="stable")
    live = np.searchsorted(-short[order], -np.arange(short.max(initial=0)), side="left")
    for at, n in enumerate(live.tolist()):
        some = order[:n]
        state = out[some]
        out[some] = _CRC[(state ^ data[starts[some] + at]) & 0xFF] ^ (state >> np.uint32(8))
    out = ~out
    for i in np.flatnonzero(lengths > LONG_WORD):
        out[i] = zlib.crc32(data[starts[i]:starts[i] + lengths[i]])
    return out


def feature_buckets(texts: pa.Array, longest: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of every feature of every text, the features' bounds by text, and the texts' word counts.

    A word is a run of ASCII letters and digits and any other characters beyond ASCII,
    with A-Z folded.  Features are runs of 1 to ``longest`` words, joined by one space.
    """
    data, bounds = text_bytes(texts)
    inside = _IN_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    opens = inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]]))
    closes = inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    of_text = np.searchsorted(starts, bounds)
    owner = np.repeat(np.arange(len(texts)), np.diff(of_text))
    # Words one after another with one space between, so that a run of words is a run of bytes.
    lengths = ends - starts
    places = np.concatenate([[0], np.cumsum(lengths + 1)])[:-1]
    joined, spaces = np.full(int(lengths.sum()) + len(lengths), 0x20, np.uint8), places + lengths
    letters = np.ones(len(joined), bool)
    letters[spaces] = False
    joined[letters] = _LOWER[data[inside]]
    found, owners = [], []
    for size in range(1, longest + 1):
        first = np.flatnonzero(owner[:len(owner) - size + 1] == owner[size - 1:])
        last = first + size - 1
        found.append(crc32_of_runs(joined, places[first], places[last] + lengths[last] - places[first]) % BUCKETS)
        owners.append(owner[first])
    buckets, owners = np.concatenate(found), np.concatenate(owners)
    if longest > 1:
        order = np.argsort(owners, kind="stable")
        buckets, owners = buckets[order], owners[order]
    return buckets.astype(np.int64), np.searchsorted(owners, np.arange(len(texts) + 1)), np.diff(of_text)


def bucket_counts(texts: DataFrame, longest: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket; every task sends one count per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for lo, hi in slices(batch.column(0)):
                total += np.bincount(feature_buckets(batch.column(0).slice(lo, hi - lo), longest)[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and in the documents."""
    all_s, all_t = int(documents.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(UNIT * math.log((t + 1) * all_s / ((s + 1) * all_t)))
                     for s, t in zip(documents.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(gain: np.ndarray, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch.column(1)):
                buckets, bounds, words = feature_buckets(batch.column(1).slice(lo, hi - lo), longest)
                n = np.diff(bounds)
                sums = np.diff(np.concatenate([[0], np.cumsum(gain[buckets])])[bounds])
                columns = (n, words, sums // np.maximum(n, 1))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), *map(pa.array, columns)],
                                                 ["doc_id", "n_features", "n_words", "weight"])
    return weights


def gumbel(key: Column, seed: int) -> Column:
    """Whole thousandths of Gumbel noise that depends on the seed and the key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / F.lit(4294967296.0)
    return F.floor(-float(UNIT) * F.log(-F.log(uniform))).cast("long")


def _sorted(rows: DataFrame) -> DataFrame:
    """Rows numbered from the highest score down, ties by smaller id, rows without an id last."""
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    return numbered(rows.repartitionByRange(*order).sortWithinPartitions(*order), "place")


def cut_score(scored: DataFrame, count: int, total: int, width: float = BRACKET) -> int:
    """The ``count``-th highest ``score`` of the ``total`` rows (``count`` from 1 on)."""
    while True:
        share = [max(0.0, 1 - count / total - width), min(1.0, 1 - count / total + width)]
        low, high = scored.agg(F.percentile_approx("score", share, 10_000)).first()[0]
        low, high = low if share[0] else None, high if share[1] < 1 else None
        inside = F.lit(True) if low is None else F.col("score") >= low
        above = F.lit(False) if high is None else F.col("score") > high
        n_above, n_inside = scored.agg(F.count_if(above), F.count_if(inside & ~above)).first()
        if n_above < count <= n_above + n_inside:
            return _sorted(scored.where(inside & ~above).select("score", "doc_id")).where(F.col("place") == count - n_above - 1).first()["score"]
        width *= 4


def draw_like_target(documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
                     longest: int = 1, seed: int = 2024) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    ``documents`` has ``doc_id`` and ``text``, ``target`` has ``text``; both may have more
    columns, which are ignored.  Of the documents with at least ``least_words`` words,
    ``percent`` hundredths (rounded down) with the highest scores are drawn and ranked
    from 1; ties go to the smaller ``doc_id``.  All others have a null ``rank``.

    Null and empty texts have no features and weight 0.  Rows that repeat an id are
    judged one by one and share its noise; rows without an id share theirs, too, and lose ties.
    An empty target leaves all gains to the documents' own counts.
    """
    gain = gains(bucket_counts(documents, longest), bucket_counts(target, longest))
    weighed = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh(gain, longest), _LONGS)
    scored = keep(weighed.withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed)), "target-scores")
    columns = ["doc_id", "n_features", "weight", "score"]
    large = scored.where(F.col("n_words") >= least_words)
    total = large.count()
    count = percent * total // 100
    if not count:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    cut = cut_score(large, count, total)
    drawn = (F.col("n_words") >= least_words) & (F.col("score") >= cut)
    # Rows that tie with the last one drawn are sorted, too; those beyond the count have no rank.
    ranked = _sorted(scored.where(drawn).select(*columns)).select(*columns, F.when(F.col("place") < count, F.col("place") + 1).alias("rank"))
    return ranked.unionByName(scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))
