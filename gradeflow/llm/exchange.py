"""Ask the whole corpus about fingerprints, in blocks.

Documents are dealt into blocks of a few megabytes.  Each block sends its distinct
fingerprints once, cut into ranges; all that fall into one range meet there, and
the range sends one answer per fingerprint back to each block, in the order they
came.  A fingerprint that a third of all documents hold thus travels once per
block, not once per document, and no task sees more than its range or its block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.tables import parts, stored

QUESTIONS = "block long, range long, keys binary, facts binary"
ANSWERS = "block long, range long, answer binary"
#: Stored megabytes of documents per block.
BLOCK_MB = 1.5
#: Low bits that packed fingerprints go without, and the largest gap that fits.
_DROPPED, _GAP = np.uint64(16), np.uint64(0xFFFFFFFF)


def in_blocks(documents: DataFrame, *more: Column, least: int = 1) -> tuple[DataFrame, int]:
    """Documents with their block number, and the number of ranges for the answers."""
    documents = stored(documents, "documents")
    blocks = max(least, parts(documents, BLOCK_MB))
    place = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    return documents.select(F.pmod(place, F.lit(blocks)).alias("block"), "doc_id", "text", *more), max(4, blocks // 3)


def edge(number: int, ranges: int) -> np.uint64:
    """Least fingerprint of a range."""
    return np.uint64((number << 64) // ranges)


def cuts(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Bounds of each range in sorted keys."""
    return np.append(np.searchsorted(keys, np.array([edge(i, ranges) for i in range(ranges)])), len(keys))


def pack(keys: np.ndarray, least: np.uint64) -> tuple[bytes, np.ndarray]:
    """Sorted fingerprints of a range as 32-bit gaps, and the place of each among them.

    The range's ``least`` is taken off and the upper 48 bits are kept.  Wider gaps
    take fillers, so places can be missing.
    """
    short = (keys - least) >> _DROPPED
    gaps = np.diff(short, prepend=np.uint64(0))
    wide = (gaps // _GAP).astype(np.int64)
    places = np.cumsum(wide + 1) - 1
    out = np.full(int(places[-1]) + 1 if len(keys) else 0, _GAP, np.uint64)
    out[places] = gaps % _GAP
    return out.astype(np.uint32).tobytes(), places


def unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint32), dtype=np.uint64)


def bits(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def flags(data: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, np.uint8), count=n).astype(bool)


def pack_counts(counts: np.ndarray) -> bytes:
    """Counts in one byte each; the few larger ones follow with their places."""
    large = np.flatnonzero(counts > 254)
    low = np.minimum(counts, 255).astype(np.uint8)
    return np.array([len(counts)], np.int64).tobytes() + low.tobytes() + large.astype(np.int64).tobytes() + counts[large].astype(np.int64).tobytes()


def unpack_counts(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    out = np.frombuffer(data, np.uint8, n, 8).astype(np.int64)
    large = np.frombuffer(data[8 + n:], np.int64).reshape(2, -1)
    out[large[0]] = large[1]
    return out


def questions(rows: list[tuple[int, int, bytes, bytes]]) -> pa.Table:
    kinds = [("block", pa.int64()), ("range", pa.int64()), ("keys", pa.binary()), ("facts", pa.binary())]
    return pa.table([pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(kinds)], names=[n for n, _ in kinds])


def answer(asked: DataFrame, decide: Callable[[list[bytes], list[bytes]], list[bytes]]) -> DataFrame:
    """One answer for each question; ``decide`` sees all keys and facts of a range."""
    def settle(table: pa.Table) -> pa.Table:
        return table.select(["block", "range"]).append_column(
            "answer", pa.array(decide(table["keys"].to_pylist(), table["facts"].to_pylist()), pa.binary()))

    return asked.groupBy("range").applyInArrow(settle, ANSWERS)


def by_range(table: pa.Table) -> dict[int, bytes]:
    """A block's answers by range."""
    return dict(zip(table["range"].to_pylist(), table["answer"].to_pylist(), strict=True))
