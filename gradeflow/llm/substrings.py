"""Remove passages that an earlier document already has, word for word.

1. Every document is cut into blocks of 7 words that don't overlap: the anchors.
   Any 13 words in a row hold a whole anchor of their own document, so a passage of
   that length shared by two documents shows as a 7-word window of one that equals
   an anchor of the other.
2. Every document's rolling 7-word windows are looked up among the anchors.
3. Around each hit the match is extended: the 13-word windows that hold it are
   compared across documents, and those that an earlier document has too are
   marked.  The union of the marked windows is the maximal repeat.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame

from gradeflow.llm import exchange
from gradeflow.llm.words import Words, split_words, text_bytes, window_hashes, windows_inside

#: Stands for a missing id: later than all others.
_LAST = np.iinfo(np.int64).max - 1
KEPT = "doc_id long, n_words long, n_removed long, kept_text string"


def _owners(words: Words, places: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.bounds, places, side="right") - 1


class _Block:
    """The documents of one block and the fingerprints they ask about."""

    def __init__(self, table: pa.Table, window: int, ranges: int) -> None:
        self.window, self.anchor, self.ranges = window, (window + 1) // 2, ranges
        self.ids = table["doc_id"].fill_null(_LAST).to_numpy()
        self.texts = table["text"].combine_chunks()
        self.words = split_words(self.texts)
        self.places = np.flatnonzero(windows_inside(self.words, self.anchor))
        hashes = window_hashes(self.words.hashes, self.anchor)[self.places]
        self.keys, self.which = np.unique(hashes, return_inverse=True)

    def anchors(self) -> list[tuple[int, bytes, bytes]]:
        """Range, keys and two facts for each: is it an anchor; do two documents hold it."""
        owner = _owners(self.words, self.places)
        anchored = np.zeros(len(self.keys), bool)
        anchored[self.which[(self.places - self.words.bounds[owner]) % self.anchor == 0]] = True
        low, high = np.full(len(self.keys), len(self.ids)), np.full(len(self.keys), -1)
        np.minimum.at(low, self.which, owner)
        np.maximum.at(high, self.which, owner)
        rows, cuts = [], exchange.cuts(self.keys, self.ranges)
        for k, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            if hi > lo:
                packed, at = exchange.pack(self.keys[lo:hi], exchange.edge(k, self.ranges))
                facts = np.zeros((2, at[-1] + 1), bool)
                facts[:, at] = anchored[lo:hi], (low < high)[lo:hi]
                rows.append((k, packed, exchange.bits(facts)))
        return rows

    def repeats(self, answers: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows around the hits: their places, distinct fingerprints and which is whose."""
        hit, cuts = np.zeros(len(self.keys), bool), exchange.cuts(self.keys, self.ranges)
        for k, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            if hi > lo:
                at = exchange.pack(self.keys[lo:hi], exchange.edge(k, self.ranges))[1]
                hit[lo:hi] = exchange.flags(answers[k], at[-1] + 1)[at]
        near = np.zeros(len(self.words.hashes) + 1, np.int32)
        found = self.places[hit[self.which]]
        np.add.at(near, np.maximum(found - (self.window - self.anchor), 0), 1)
        np.add.at(near, found + 1, -1)
        inside = windows_inside(self.words, self.window)
        places = np.flatnonzero((np.cumsum(near)[:len(inside)] > 0) & inside)
        keys, which = np.unique(window_hashes(self.words.hashes, self.window)[places], return_inverse=True)
        return places, keys, which

    def first_holders(self, places: np.ndarray, keys: np.ndarray, which: np.ndarray) -> np.ndarray:
        """Least document id of the block that holds each window."""
        first = np.full(len(keys), np.iinfo(np.int64).max)
        np.minimum.at(first, which, self.ids[_owners(self.words, places)])
        return first


def _shared_anchors(keys: list[bytes], facts: list[bytes]) -> list[bytes]:
    own = [exchange.unpack(k) for k in keys]
    told = [exchange.flags(f, 2 * len(k)).reshape(2, -1) for k, f in zip(own, facts, strict=True)]
    distinct, which = np.unique(np.concatenate(own), return_inverse=True)
    anchored, twice = np.concatenate(told, axis=1)
    hit = np.bincount(which, anchored, len(distinct)) > 0
    hit &= np.bincount(which, 1 + twice, len(distinct)) > 1
    return [exchange.bits(x) for x in np.split(hit[which], np.cumsum([len(k) for k in own])[:-1])]


def _held_earlier(keys: list[bytes], facts: list[bytes]) -> list[bytes]:
    sizes = np.cumsum([len(k) // 8 for k in keys])[:-1]
    distinct, which = np.unique(np.frombuffer(b"".join(keys), np.uint64), return_inverse=True)
    holder = np.frombuffer(b"".join(facts), np.int64)
    first = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(first, which, holder)
    return [exchange.bits(x) for x in np.split(first[which] < holder, sizes)]


def remove_repeats(documents: DataFrame, window: int = 13, keep_layout: bool = False) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` of every document.

    A word goes if it lies in a run of ``window`` words that also starts in a
    document with a smaller id; runs are judged on the texts as they came.  The
    kept words are joined by single spaces, or with ``keep_layout`` followed by the
    white space they had, so that a text that loses nothing stays as it is.  Null and empty texts have no words and
    an empty ``kept_text``; rows that share an id don't count as earlier than each
    other.  Rows without an id come after all that have one, and count as sharing theirs.
    """
    blocks, ranges = exchange.in_blocks(documents)

    def ask_anchors(table: pa.Table) -> pa.Table:
        block = table["block"][0].as_py()
        return exchange.questions([(block, *row) for row in _Block(table, window, ranges).anchors()])

    def ask_windows(table: pa.Table, hits: pa.Table) -> pa.Table:
        block = _Block(table, window, ranges)
        places, keys, which = block.repeats(exchange.by_range(hits))
        first, cuts = block.first_holders(places, keys, which), exchange.cuts(keys, ranges)
        return exchange.questions([(table["block"][0].as_py(), k, keys[lo:hi].tobytes(), first[lo:hi].tobytes())
                                   for k, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if hi > lo])

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(table, window, ranges)
        places, keys, which = block.repeats(exchange.by_range(answers.filter(pa.compute.greater_equal(answers["range"], 0))))
        first, earlier = block.first_holders(places, keys, which), np.zeros(len(keys), bool)
        cuts = exchange.cuts(keys, ranges)
        for k, answer in exchange.by_range(answers.filter(pa.compute.less(answers["range"], 0))).items():
            lo, hi = cuts[-k - 1], cuts[-k]
            earlier[lo:hi] = exchange.flags(answer, hi - lo)
        owner = _owners(block.words, places)
        gone = places[earlier[which] | (first[which] < block.ids[owner])]
        cover = np.zeros(len(block.words.hashes) + 1, np.int32)
        np.add.at(cover, gone, 1)
        np.add.at(cover, gone + window, -1)
        keep = np.cumsum(cover)[:-1] == 0
        kept = np.concatenate([[0], np.cumsum(keep)])[block.words.bounds]
        texts = []
        if keep_layout:
            data, bounds = text_bytes(block.texts)
            spans = np.diff(np.append(block.words.starts, len(data)))
            stay = np.concatenate([np.ones(len(data) - spans.sum(), bool), np.repeat(keep, spans)])
            # White space before a text's first word belongs to no word of its own.
            for i in np.flatnonzero(np.diff(bounds)):
                first = block.words.starts[block.words.bounds[i]] if block.words.bounds[i] < block.words.bounds[i + 1] else bounds[i + 1]
                stay[bounds[i]:first] = True
                texts.extend([b""] * (i - len(texts)))
                texts.append(data[bounds[i]:bounds[i + 1]][stay[bounds[i]:bounds[i + 1]]].tobytes())
            texts.extend([b""] * (len(block.ids) - len(texts)))
        for i, text in enumerate([] if keep_layout else block.texts.cast(pa.binary()).to_pylist()):
            words, (lo, hi) = (text or b"").split(), block.words.bounds[i:i + 2]
            texts.append(b" ".join(words if kept[i + 1] - kept[i] == hi - lo else compress(words, keep[lo:hi])))
        counts = block.words.counts
        return pa.table([table["doc_id"], pa.array(counts), pa.array(counts - np.diff(kept)), pa.array(texts, pa.binary()).cast(pa.string())],
                        names=["doc_id", "n_words", "n_removed", "kept_text"])

    hits = exchange.answer(blocks.groupBy("block").applyInArrow(ask_anchors, exchange.QUESTIONS), _shared_anchors)
    windows = blocks.groupBy("block").cogroup(hits.groupBy("block")).applyInArrow(ask_windows, exchange.QUESTIONS)
    earlier = exchange.answer(windows, _held_earlier).selectExpr("block", "-1 - range as range", "answer")
    return blocks.groupBy("block").cogroup(hits.unionByName(earlier).groupBy("block")).applyInArrow(cut, KEPT)
