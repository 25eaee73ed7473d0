"""Words of Arrow text batches as numpy arrays.

A word is a run of bytes other than space and the control characters tab to
carriage return (U+0009 to U+000D); UTF-8 never uses those bytes inside another
character, so whole texts can be cut on the bytes.  No Python object is made per
word, and a word's 64-bit fingerprint is the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time; the arrays of a slice take about 40 times as much memory.
SLICE_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
#: The first n bytes of a little-endian number.
_FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
#: Words of more bytes are rare and hashed one by one.
LONG_WORD = 64


@dataclass
class Words:
    """The words of several texts, in order.

    ``hashes``, ``starts`` and ``ends`` (byte places in ``data``) have one entry
    per word; text ``i`` owns the words ``bounds[i]`` to ``bounds[i + 1]``.
    """

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one map)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and each text's bounds in them; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, places, data = texts.buffers()
    bounds = np.frombuffer(places, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Cut texts into words; ``lower`` folds A-Z before hashing."""
    data, bounds = text_bytes(texts)
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(data, none.astype(np.uint64), none, none, np.zeros(len(bounds), np.int64))
    inside = _IS_WORD[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < n)]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = span_hashes(_LOWER[data] if lower else data, starts, ends)
    return Words(data, hashes, starts, ends, np.searchsorted(starts, bounds))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprint of the bytes from each start up to its end, read eight at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) + 1,), np.uint64, padded, strides=(1,))
    length = ends - starts
    out = length.astype(np.uint64) * _STEP
    left = np.flatnonzero(length <= LONG_WORD)
    for at in range(0, LONG_WORD, 8):
        left = left[length[left] > at]
        if not len(left):
            break
        part = eights[starts[left] + at] & _FIRST[np.minimum(length[left] - at, 8)]
        value = (out[left] ^ part) * _BASE
        out[left] = value ^ (value >> np.uint64(32))
    for i in np.flatnonzero(length > LONG_WORD):
        out[i] = int.from_bytes(blake2b(data[starts[i]:ends[i]], digest_size=8).digest(), "little")
    return mix(out)


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``max_bytes`` together; a longer text stands alone."""
    _, bounds = text_bytes(texts)
    lo = 0
    while lo < len(bounds) - 1:
        hi = int(np.searchsorted(bounds, bounds[lo] + max_bytes, side="right")) - 1
        hi = min(max(hi, lo + 1), len(bounds) - 1)
        yield lo, hi
        lo = hi


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of each run of ``size`` words, whatever text they belong to."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for i in range(1, size):
        out *= _STEP
        out += hashes[i:i + n]
    return mix(out)


def windows_inside(words: Words, size: int) -> np.ndarray:
    """Which of the ``window_hashes`` stay within one text."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, bool)
    last = np.repeat(words.bounds[1:], words.counts)[:n]
    return np.arange(size, n + size) <= last
