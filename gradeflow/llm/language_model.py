"""Log-probability of texts under a word model with deleted interpolation.

A word's probability after another mixes three estimates: how often the pair
occurred among all that follow the first word, how often the second word occurred
at all, and an additively smoothed share that leaves room for new words.  The
weights of the mixture depend on how often the first word was seen.  They are
learned by expectation-maximisation on held-out counts: each block of documents is
predicted from the counts of all the others.

Counts cover all training texts and stay with Spark; the driver sees one number per
cell of a fixed grid of rounded estimates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.llm import exchange
from gradeflow.llm.tables import keep
from gradeflow.llm.words import split_words, window_hashes

SMOOTHING = 0.1
#: Documents are dealt into so many blocks at least, so that every block has others to learn from.
LEAST_BLOCKS = 16
END, START = np.uint64(0x656E64), np.uint64(0x7374617274)
#: Context frequencies are told apart by powers of two up to this one.
BUCKETS = 24
SCORES = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"

#: Grid of estimates: quarter powers of two of the pair's share over the smoothed share, and tenths of the word's.
_STEPS, _TENTHS = 200, 12


class _Block:
    """Tokens of one block of documents, and its distinct words and pairs."""

    def __init__(self, table: pa.Table, ranges: int) -> None:
        self.ids, self.ranges = table["doc_id"], ranges
        words = split_words(table["text"].combine_chunks(), lower=True)
        self.ends = words.bounds[1:] + np.arange(1, len(self.ids) + 1)
        self.starts = words.bounds[:-1] + np.arange(len(self.ids))
        tokens = np.empty(len(words.hashes) + len(self.ids), np.uint64)
        tokens[self.ends - 1] = END
        tokens[np.delete(np.arange(len(tokens)), self.ends - 1)] = words.hashes
        before = np.roll(tokens, 1)
        before[self.starts] = START
        pairs = window_hashes(np.stack([before, tokens], 1).ravel(), 2)[::2]
        self.learn = np.repeat(table["learn"].to_numpy(), self.ends - self.starts)
        self.orders = [np.unique(x, return_inverse=True) for x in (tokens, pairs)]
        # The word before a text's first one is its start; it was seen once per text, as the end was.
        self.context = np.roll(self.orders[0][1], 1)
        self.context[self.starts] = self.orders[0][1][self.ends - 1]
        self.own = [np.bincount(which, self.learn, len(keys)).astype(np.int64) for keys, which in self.orders]

    def ask(self) -> list[tuple[int, bytes, bytes]]:
        """Even ranges ask for words, odd ones for pairs; every block asks all word ranges."""
        rows = []
        for order, ((keys, _), own) in enumerate(zip(self.orders, self.own, strict=True)):
            cuts = exchange.cuts(keys, self.ranges)
            for k, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                packed, at = exchange.pack(keys[lo:hi], exchange.edge(k, self.ranges))
                counts = np.zeros(len(packed) // 4, np.int64)
                counts[at] = own[lo:hi]
                rows.append((2 * k + order, packed, exchange.pack_counts(counts)))
        return rows

    def counts(self, answers: dict[int, bytes]) -> tuple[list[np.ndarray], int, int]:
        """Count of each distinct word and pair in all training texts; all tokens, distinct words."""
        found, total, distinct = [], 0, 0
        for order, (keys, _) in enumerate(self.orders):
            cuts, out = exchange.cuts(keys, self.ranges), np.zeros(len(keys), np.int64)
            for k, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                told = np.frombuffer(answers[2 * k + order], np.int64, 2)
                total, distinct = (total + told[0], distinct + told[1]) if not order else (total, distinct)
                out[lo:hi] = exchange.unpack_counts(answers[2 * k + order][16:])[exchange.pack(keys[lo:hi], exchange.edge(k, self.ranges))[1]]
            found.append(out)
        return found, int(total), int(distinct)

    def estimates(self, counts: list[np.ndarray], total: int, distinct: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per token: frequency bucket of the context, and the pair's, the word's and the smoothed share."""
        context, word, pair = counts[0][self.context], counts[0][self.orders[0][1]], counts[1][self.orders[1][1]]
        bucket = np.minimum(np.ceil(np.log2(context + 1)), BUCKETS - 1).astype(np.int64)
        smooth = (word + SMOOTHING) / (total + SMOOTHING * (distinct + 1))
        return bucket, pair / np.maximum(context, 1), word / max(total, 1), smooth


def _total(keys: list[bytes], facts: list[bytes]) -> list[bytes]:
    own = [exchange.unpack(k) for k in keys]
    distinct, which = np.unique(np.concatenate(own), return_inverse=True)
    counts = np.bincount(which, np.concatenate([exchange.unpack_counts(f) for f in facts]), len(distinct)).astype(np.int64)
    head = np.array([counts.sum(), np.count_nonzero(counts)], np.int64).tobytes()
    return [head + exchange.pack_counts(x) for x in np.split(counts[which], np.cumsum([len(k) for k in own])[:-1])]


def learn_weights(cells: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Mixture weights (pair, word, smoothed) per context bucket, by expectation-maximisation.

    A bucket without held-out tokens trusts the smoothed share alone.
    """
    weights = np.tile([0.0, 0.0, 1.0], (BUCKETS, 1))
    bucket, step, tenth = cells // (_STEPS * _TENTHS), cells // _TENTHS % _STEPS, cells % _TENTHS
    shares = np.stack([np.where(step > 0, 2.0 ** ((step - 60) / 4), 0), tenth / 10, np.ones(len(cells))], 1)
    for k in np.unique(bucket):
        own, n, mix = shares[bucket == k], counts[bucket == k], np.array([0.4, 0.3, 0.3])
        for _ in range(rounds):
            part = own * mix
            mix = (part / part.sum(1, keepdims=True) * n[:, None]).sum(0) / n.sum()
        weights[k] = 0.999 * mix + 0.001 * np.array([0, 0, 1])
    return weights


def score_texts(documents: DataFrame) -> DataFrame:
    """Score every row of ``doc_id``, ``text`` and ``learn`` (true: a training text).

    Tokens are the text's words, A-Z folded, and one end.  ``n_known`` tokens occur
    in training texts, which have ``train_tokens``.  ``base_score`` is the log10
    probability under the smoothed word shares alone, ``score`` under the mixture.
    A null text counts as empty and is just an end.  Ids may be null or repeated.
    """
    blocks, ranges = exchange.in_blocks(documents, F.col("learn"), least=LEAST_BLOCKS)

    def ask(table: pa.Table) -> pa.Table:
        number = table["block"][0].as_py()
        return exchange.questions([(number, *row) for row in _Block(table, ranges).ask()])

    def held_out(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(table, ranges)
        counts, total, distinct = block.counts(exchange.by_range(answers))
        others = [c - own for c, own in zip(counts, block.own, strict=True)]
        bucket, pair, word, smooth = (x[block.learn] for x in block.estimates(others, total - int(block.learn.sum()), distinct))
        step = np.where(pair > 0, np.clip(np.rint(4 * np.log2(np.maximum(pair, 1e-300) / smooth)) + 60, 1, _STEPS - 1), 0).astype(np.int64)
        tenth = np.clip(np.rint(10 * word / smooth), 0, _TENTHS - 1).astype(np.int64)
        cells, n = np.unique((bucket * _STEPS + step) * _TENTHS + tenth, return_counts=True)
        return pa.table({"cell": pa.array(cells, pa.int64()), "n": pa.array(n, pa.int64())})

    answers = keep(exchange.answer(blocks.groupBy("block").applyInArrow(ask, exchange.QUESTIONS), _total), "counts")
    cells = (blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(held_out, "cell long, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
    weights = learn_weights(cells["cell"].to_numpy(), cells["n"].to_numpy())

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(table, ranges)
        counts, total, distinct = block.counts(exchange.by_range(answers))
        bucket, pair, word, smooth = block.estimates(counts, total, distinct)
        mixed = (weights[bucket] * np.stack([pair, word, smooth], 1)).sum(1)
        sums = [np.add.reduceat(x, block.starts) for x in (word > 0, np.log10(smooth), np.log10(mixed))]
        return pa.table({"doc_id": block.ids, "n_tokens": pa.array(block.ends - block.starts), "n_known": pa.array(sums[0].astype(np.int64)),
                         "train_tokens": pa.array(np.full(len(block.ids), total)), "base_score": pa.array(sums[1]), "score": pa.array(sums[2])})

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, SCORES)
