"""Find benchmark items inside training texts, edited copies included.

Runs of three words seed the search.  Every run of an item is looked up, so a copy
is seen wherever three words in a row are intact, however common they are.  Places
that share too few words with the item to reach the score are passed over; around
the others the item is aligned with the text (Smith-Waterman: local, with insertions
and deletions), and the best score decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.words import slices, split_words, window_hashes, windows_inside

SEED_WORDS = 3
MATCH, MISS, GAP = 2, -1, -1
#: Share of an item's own score, or score of a run of so many words, that makes a leak.
LEAST_SHARE = 0.5
LEAST_WORDS = 20
#: Bytes of benchmark text held by a task at a time; a larger benchmark takes more passes.
ITEM_BYTES = 8_000_000
LEAKS = "doc_id long, item_id long, score double, start_word int, end_word int, item_start int, item_end int"

_BITS = 1 << 20


@dataclass
class Seeds:
    """Sorted fingerprints of word runs, and the item and place of each."""

    runs: np.ndarray
    items: np.ndarray
    places: np.ndarray

    def __post_init__(self) -> None:
        self.maybe = np.zeros(_BITS, bool)
        self.maybe[self.runs & np.uint64(_BITS - 1)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in ``hashes``, seed) with equal fingerprints."""
        at = np.flatnonzero(self.maybe[hashes & np.uint64(_BITS - 1)])
        lo, hi = (np.searchsorted(self.runs, hashes[at], side=side) for side in ("left", "right"))
        n = hi - lo
        first = np.repeat(lo - np.concatenate([[0], np.cumsum(n)[:-1]]) if len(n) else lo, n)
        return np.repeat(at, n), first + np.arange(n.sum())


def align(item: np.ndarray, windows: np.ndarray, band: int | None = None) -> list[tuple[int, int, int, int, int]]:
    """Best local alignment of an item's words with each row of ``windows``.

    With ``band``, the item is expected ``band`` words into the window and may drift
    by as many.  Returns (score, first and end place in the window, first and end place in the item).
    """
    n, width = windows.shape
    steps = np.arange(width, dtype=np.int32)
    table = np.zeros((len(item) + 1, n, width + 1), np.int32)
    for i, word in enumerate(item):
        row = np.maximum(table[i, :, :-1] + np.where(windows == word, MATCH, MISS), table[i, :, 1:] + GAP)
        row = np.maximum(row, 0)
        if band is not None:
            row[:, np.abs(steps - i - band) > band] = 0
        row -= GAP * steps
        table[i + 1, :, 1:] = np.maximum.accumulate(row, axis=1) + GAP * steps
    found = []
    for k in range(n):
        own = table[:, k]
        i, j = np.unravel_index(int(own.argmax()), own.shape)
        score, end_i, end_j = int(own[i, j]), int(i), int(j)
        while i and j and own[i, j] > 0:
            if own[i, j] == own[i - 1, j - 1] + (MATCH if windows[k, j - 1] == item[i - 1] else MISS):
                i, j = i - 1, j - 1
            elif own[i, j] == own[i - 1, j] + GAP:
                i -= 1
            else:
                j -= 1
        found.append((score, int(j), end_j, int(i), end_i))
    return found


def _runs(items: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    words = split_words(items["text"].combine_chunks(), lower=True)
    inside = windows_inside(words, SEED_WORDS)
    owner = np.repeat(np.arange(len(items)), words.counts)[:len(inside)][inside]
    places = np.flatnonzero(inside)
    each = [words.hashes[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
    return each, window_hashes(words.hashes, SEED_WORDS)[inside], owner, places - words.bounds[owner]


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every (document, item) pair whose alignment is good enough, with its spans.

    ``score`` is the share of the item's own score; the spans count words from 0,
    ends excluded.  Items of fewer than three words, and null or empty texts on
    either side, match nothing; nor do copies without three intact words in a row.
    Repeated items are each reported.
    """
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("n")).first()["n"]
    passes = math.ceil(size / ITEM_BYTES) or 1
    found = [_find_leaks(documents, benchmark.select("item_id", "text").where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).toArrow())
             for k in range(passes)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _find_leaks(documents: DataFrame, items: pa.Table) -> DataFrame:
    each, hashes, owner, places = _runs(items)
    seeds = np.argsort(hashes, kind="stable")
    wanted = items["item_id"].to_pylist(), each, Seeds(hashes[seeds], owner[seeds], places[seeds])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column(0).to_pylist(), []
            for lo, hi in slices(batch.column(1)):
                rows += [(ids[lo + doc], *rest) for doc, *rest in _leaks_in(batch.column(1).slice(lo, hi - lo), *wanted)]
            names = [x.split()[0] for x in LEAKS.split(", ")]
            kinds = [pa.int64(), pa.int64(), pa.float64(), *[pa.int32()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    return documents.select("doc_id", "text").mapInArrow(search, LEAKS)


def _leaks_in(texts: pa.Array, item_ids: list[int], items: list[np.ndarray], seeds: Seeds) -> list[tuple]:
    words = split_words(texts, lower=True)
    inside = np.flatnonzero(windows_inside(words, SEED_WORDS))
    at, seed = seeds.find(window_hashes(words.hashes, SEED_WORDS)[inside])
    order = np.argsort(seeds.items[seed], kind="stable")
    at, seed = inside[at[order]], seed[order]
    doc = np.searchsorted(words.bounds, at, side="right") - 1
    best: dict[tuple[int, int], tuple] = {}
    found, begins = np.unique(seeds.items[seed], return_index=True)
    for item, begin, end in zip(found, begins, np.append(begins, len(seed))[1:], strict=True):
        own, size = slice(begin, end), len(items[item])
        least = min(LEAST_SHARE * MATCH * size, MATCH * LEAST_WORDS)
        # Where the item would start; starts in one cell share a window that holds them all.
        cells = np.unique(np.stack([doc[own], (at[own] - seeds.places[seed[own]] - words.bounds[doc[own]]) // size], 1), axis=0)
        for lo in range(0, len(cells), step := max(1, 4_000_000 // (3 * size * size))):
            cell = cells[lo:lo + step]
            first = words.bounds[cell[:, 0]] + (cell[:, 1] - 1) * size + size // 2
            place = first[:, None] + np.arange(3 * size)
            there = (place >= words.bounds[cell[:, 0]][:, None]) & (place < words.bounds[cell[:, 0] + 1][:, None])
            windows = np.where(there, words.hashes[np.clip(place, 0, len(words.hashes) - 1)], np.uint64(0))
            # No alignment scores more than all words of the window that the item has, too.
            enough = np.flatnonzero(MATCH * np.isin(windows, items[item]).sum(1) >= least)
            for (owner, _), start, (score, a, b, c, d) in zip(cell[enough], first[enough], align(items[item], windows[enough]), strict=True):
                if score >= least:
                    base = int(start - words.bounds[owner])
                    row = (int(owner), item_ids[item], score / (MATCH * size), base + a, base + b, c, d)
                    key = (int(owner), int(item))
                    if key not in best or best[key][2] < row[2]:
                        best[key] = row
    return list(best.values())
