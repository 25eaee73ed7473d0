"""Near-duplicate documents, linked by the overlap of their word shingles.

1. Each document's shingle set is summed up in SetSketch registers: the least
   exponential hash of the set per register, kept as a truncated logarithm.
   Registers of two sets agree about as often as the sets overlap.
2. Bands of registers are bucket keys.  Every member of a bucket points to the
   bucket's first document; documents that hang together this way are a cluster.
   Different documents with common boilerplate can form a large one, so within the
   buckets of large clusters registers are compared, and only alike ones stay together.
3. Within a cluster, the likelihood of the registers of two sets screens pairs,
   and the whole shingle sets decide.

Documents with equal sets are handled as one.  Buckets and clusters are cut into
blocks.  Who is tied to the first document needn't be compared with others that are,
so a huge group of copies isn't paired off; the others meet every block, a block of
them at a time, so no piece of work grows with the group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.components import components
from gradeflow.llm.tables import keep
from gradeflow.llm.words import mix, slices, split_words, window_hashes, windows_inside

#: A pair at the default similarity shares no band once in fifteen thousand times.
BANDS, ROWS = 32, 6
#: Ratio of neighbouring register values, and the rate of the exponential hashes.
BASE, RATE = 1.001, 20.0
#: Pairs whose most likely similarity is this much below the wanted one aren't verified (over five standard errors).
SCREEN = 0.2
#: Documents that a block has, about; two blocks at most are held at a time.
BLOCK = 1024

_FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle fingerprints of every text, one after another, and their bounds.

    A text of fewer than ``size`` words has one shingle, the whole of it; a text
    without words has none.
    """
    words = split_words(texts, lower=True)
    inside = windows_inside(words, size)
    hashes = window_hashes(words.hashes, size)[inside]
    owner = np.repeat(np.arange(len(texts)), words.counts)[:len(inside)][inside]
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    whole = [window_hashes(words.hashes[words.bounds[i]:words.bounds[i + 1]], int(words.counts[i]))[0] + np.uint64(1) for i in short]
    hashes, owner = np.concatenate([hashes, np.array(whole, np.uint64)]), np.concatenate([owner, short])
    _, first = np.unique(mix(hashes + owner.astype(np.uint64)), return_index=True)
    first = first[np.argsort(owner[first], kind="stable")]
    return hashes[first], np.searchsorted(owner[first], np.arange(len(texts) + 1))


def registers(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SetSketch registers, one row per set; empty sets have zeros."""
    full = np.flatnonzero(np.diff(bounds))
    least = np.empty((len(full), len(_FACTORS)), np.uint64)
    for i, factor in enumerate(_FACTORS):
        least[:, i] = np.minimum.reduceat(hashes * factor, bounds[full]) if len(full) else 0
    value = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0 ** 64) / RATE
    out = np.zeros((len(bounds) - 1, len(_FACTORS)), np.uint16)
    out[full] = np.clip(np.floor(1 - np.log(value) / np.log(BASE)), 0, 65535)
    return out


def maybe_similar(own: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, least: float) -> np.ndarray:
    """Whether the most likely similarity of a set with each other one is at least ``least``.

    Given both sizes, the chances that one register is above, below or equal depend
    on the similarity alone.  Their log-likelihood has one peak, so its slope at
    ``least`` tells on which side the peak lies.
    """
    above, below = (own > others).sum(1), (own < others).sum(1)
    u = size / (size + sizes)
    v = 1 - u
    slope = (own.shape[0] - above - below) / least
    for n, p, q in ((above, u, v), (below, v, u)):
        slope = slope - n * q / np.maximum(p - q * least, 1e-9)
    return (slope >= 0) & (np.minimum(size, sizes) >= least * np.maximum(size, sizes))


def _sketch(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch.column(1)):
                hashes, bounds = shingle_sets(batch.column(1).slice(lo, hi - lo), size)
                n, full = np.diff(bounds), np.flatnonzero(np.diff(bounds))
                digest = np.zeros((hi - lo, 2), np.uint64)
                for k, mixed in enumerate((mix(hashes), mix(hashes ^ np.uint64(0x5BF03635)))):
                    digest[full, k] = np.add.reduceat(mixed, bounds[full]) if len(full) else 0
                values = registers(hashes, bounds)
                low = pa.py_buffer(values.astype(np.uint8).tobytes())
                ends = pa.py_buffer((np.arange(hi - lo + 1) * len(_FACTORS)).astype(np.int32).tobytes())
                rows = values.reshape(hi - lo, BANDS, ROWS).astype(np.uint64)
                keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (hi - lo, BANDS))
                for k in range(ROWS):
                    keys = mix(keys * np.uint64(65_537) + rows[:, :, k])
                bands = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.where(n > 0, BANDS, 0))]), pa.int32()),
                                                 pa.array(keys[full].ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(n, pa.int64()), *(pa.array(digest[:, k].view(np.int64)) for k in (0, 1)), bands,
                     pa.Array.from_buffers(pa.binary(), hi - lo, [None, ends, low])],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands", "low_bytes"])
    return sketch


def join_parts(near: Callable[[int, np.ndarray], np.ndarray], ask: np.ndarray, tied: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the similar rows of one piece of work into components.

    ``near`` gives the rows similar to one, out of a mask.  Rows with ``tied`` are
    known to hang together.  In the end everybody with ``ask`` outside the tied part
    (or, if all ask, outside the largest) has been compared with all others, so no
    link between two parts is missed.
    """
    part, links, asked = np.where(tied, 0, np.arange(1, len(ask) + 1)), [], ~ask
    while True:
        main = 0 if not ask.all() else np.bincount(part).argmax()
        left = np.flatnonzero(~asked & (part != main))
        if not len(left):
            return links
        i = left[0]
        asked[i] = True
        for j in near(i, part != part[i]):
            if part[i] != part[j]:
                links.append((int(i), int(j)))
                part[part == part[i]] = part[j]


def alike_in(low_bytes: pa.Array, ask: np.ndarray, tied: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Links between sets of which at least the share ``least`` of the registers agree in the low byte."""
    rows = np.frombuffer(b"".join(low_bytes.to_pylist()), np.uint8).reshape(len(low_bytes), -1)
    return join_parts(lambda i, apart: np.flatnonzero(apart & ((rows == rows[i]).mean(1) >= least)), ask, tied)


def links_in(texts: pa.Array, ask: np.ndarray, tied: np.ndarray, size: int, percent: int) -> list[tuple[int, int]]:
    """Links between texts whose shingle sets are similar enough."""
    sets = [shingle_sets(texts.slice(lo, hi - lo), size) for lo, hi in slices(texts)]
    hashes = np.concatenate([h for h, _ in sets])
    n = np.concatenate([np.diff(b) for _, b in sets])
    bounds = np.concatenate([[0], np.cumsum(n)])
    sketches = registers(hashes, bounds)
    shingle = np.unique(hashes, return_inverse=True)[1]
    holder = np.repeat(np.arange(len(texts)), n)[np.argsort(shingle, kind="stable")]
    starts = np.concatenate([[0], np.cumsum(np.bincount(shingle))])

    def near(i: int, apart: np.ndarray) -> np.ndarray:
        maybe = maybe_similar(sketches[i], int(n[i]), sketches, n, percent / 100 - SCREEN) & apart
        if not maybe.any():
            return np.zeros(0, np.int64)
        own = shingle[bounds[i]:bounds[i + 1]]
        count = starts[own + 1] - starts[own]
        at = np.repeat(starts[own] - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        both = np.bincount(holder[at], minlength=len(texts))
        return np.flatnonzero(maybe & (100 * both >= percent * (n[i] + n - both)))

    return join_parts(near, ask, tied)


def _link_blocks(blocks: DataFrame, find: Callable[[pa.Array, np.ndarray, np.ndarray], list[tuple[int, int]]]) -> DataFrame:
    """Links that ``find`` sees within each (cluster, block) of rows ``doc_id``, ``data``, ``ask``, ``tied``."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def done() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held)
            ids = rows["doc_id"].to_numpy()
            found = find(rows["data"].combine_chunks(), rows["ask"].to_numpy(), rows["tied"].to_numpy()) if len(rows) > 1 else []
            ends = ids[np.array(found, np.int64).reshape(-1, 2)]
            return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

        last = None
        for batch in batches:
            keys = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()], 1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(keys)]
            for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
                if hi > lo:
                    if held and tuple(keys[lo]) != last:
                        yield done()
                        held = []
                    last = tuple(keys[lo])
                    held.append(batch.slice(lo, hi - lo))
        if held:
            yield done()

    return (blocks.select("cluster", "block", "doc_id", "data", "ask", "tied").repartition("cluster", "block")
            .sortWithinPartitions("cluster", "block").mapInArrow(link, "a long, b long"))


def _links(members: DataFrame, data: DataFrame, find: Callable[[pa.Array, np.ndarray, np.ndarray], list[tuple[int, int]]]) -> DataFrame:
    """Links that join the similar documents of each cluster into components.

    ``members`` has ``cluster`` and ``doc_id``, and a document may be in several
    clusters; ``data`` has what ``find`` compares, by ``doc_id``.
    """
    sizes = (members.groupBy("cluster").agg(F.min("doc_id").alias("head"), F.count("*").alias("n")).where("n > 1")
             .select("cluster", "head", F.ceil(F.col("n") / BLOCK).alias("blocks")))
    placed = members.join(sizes, "cluster").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    # Both sides are dealt out by id at every size: the members of clusters grow with the documents.
    rows = keep(placed.hint("merge").join(data, "doc_id"), "cluster-data")
    upto = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    # A cluster's first document goes to each of its blocks and ties them together.
    spread = F.when(F.col("doc_id") == F.col("head"), upto("blocks")).otherwise(F.array("own"))
    near = keep(_link_blocks(rows.withColumn("block", F.explode(spread)).withColumns({"ask": F.lit(True), "tied": F.lit(False)}), find), "near-links")
    wide = rows.where("blocks > 1")
    if wide.isEmpty():
        return near

    # In clusters of several blocks, whoever isn't tied to the first document meets every block.
    parts = components(near)
    heads = wide.select("cluster", "head").distinct().join(parts.withColumnRenamed("id", "head"), "head").select("cluster", F.col("component").alias("main"))
    wide = keep(wide.join(parts.withColumnRenamed("id", "doc_id"), "doc_id", "left").join(heads, "cluster", "left")
                .withColumn("tied", (F.col("doc_id") == F.col("head")) | F.coalesce(F.col("component") == F.col("main"), F.lit(False))), "wide-clusters")
    groups = wide.where("not tied").groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).alias("groups"))
    wide = wide.join(groups, "cluster").withColumn("group", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("groups")))
    listens = F.transform(upto("groups"), lambda g: F.col("own") * F.col("groups") + g)
    asks = F.transform(upto("blocks"), lambda b: b * F.col("groups") + F.col("group"))
    work = (wide.withColumn("block", F.explode(F.when(F.col("tied"), listens).otherwise(F.array_union(listens, asks))))
            .withColumn("ask", ~F.col("tied") & (F.col("block") % F.col("groups") == F.col("group"))))
    return near.unionByName(_link_blocks(work, find))


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked when their sets of distinct ``shingle_words``-word
    shingles (A-Z folded) share at least ``percent`` hundredths of their union;
    ``component_id`` is the least id reachable over links.  Null texts and texts
    without words have no shingles and stay alone.  ``doc_id`` should be unique;
    rows that repeat it come out once each, in one component if their texts agree.
    Rows without an id join the component of documents with equal shingles, if any,
    and have none otherwise.
    """
    documents = documents.select("doc_id", "text")
    sketches = keep(documents.mapInArrow(_sketch(shingle_words), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, low_bytes binary"), "sketches")
    sets = ["set_a", "set_b", "n_shingles"]
    first = keep(sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*sets).agg(F.min(F.struct("doc_id", "bands", "low_bytes")).alias("first"))
                 .select(*sets, "first.*"), "distinct-sets")
    bands = first.select("doc_id", F.explode("bands").alias("band"))
    buckets = bands.groupBy("band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last").drop("last")
    clusters = components(bands.join(buckets, "band").select(F.col("doc_id").alias("a"), "b"))

    large = clusters.groupBy("component").count().where(F.col("count") > BLOCK).select("component")
    if not large.isEmpty():
        inside = clusters.join(large, "component", "left_semi").select(F.col("id").alias("doc_id"))
        alike = _links(bands.join(inside, "doc_id").select(F.col("band").alias("cluster"), "doc_id"), first.select("doc_id", F.col("low_bytes").alias("data")),
                       lambda data, ask, tied: alike_in(data, ask, tied, percent / 100 - SCREEN))
        clusters = clusters.join(large, "component", "left_anti").unionByName(components(alike))
    near = _links(clusters.select(F.col("component").alias("cluster"), F.col("id").alias("doc_id")), documents.select("doc_id", F.col("text").alias("data")),
                  lambda data, ask, tied: links_in(data, ask, tied, shingle_words, percent))
    found = components(near)
    groups = first.select(*sets, F.col("doc_id").alias("id")).join(found, "id", "left").select(*sets, F.coalesce("component", "id").alias("component_id"))
    return sketches.select("doc_id", *sets).join(groups, sets, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
