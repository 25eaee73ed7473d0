"""Store the token ids of documents, with quick access to single short ones.

A store is a folder of three Parquet tables, so whatever Spark can write to can hold it:

* ``dictionary``: one row with a zstandard dictionary, its hash, and the width of an id.
  It is trained on the id arrays of some documents and shared by all, as a short
  document has too little of its own to learn from.
* ``blocks``: runs of documents in ascending ``doc_id`` order.  Every document is
  compressed by itself.  ``frames`` has their compressed ids one after another;
  ``doc_ids``, ``ends`` (bytes) and ``token_ends`` are the index into it, and
  ``dictionary`` is the hash of the dictionary that they need.  ``shard`` and ``before``
  say which task wrote a block and how many ids that task wrote ahead of it.
* ``shards``: the number of ids ahead of each shard.

A single document is found by the blocks' first and last id, cut out by the index and
decompressed alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from operator import or_

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.llm.tokens import text_encoder
from gradeflow.llm.words import slices

BLOCKS = ("shard int, before long, first_id long, last_id long, dictionary string, "
          "doc_ids array<long>, ends array<long>, token_ends array<long>, frames binary")
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"
#: Texts that train the dictionary, about, and the most characters that one of them has.
SAMPLE_TEXTS, SAMPLE_CHARACTERS = 2000, 20_000
DICTIONARY_BYTES = 64 << 10
LEVEL = 3
#: Compressed bytes after which a block ends.
BLOCK_BYTES = 1 << 20
#: Bytes of text that are encoded at a time.
_AT_A_TIME = 4 << 20


def train_dictionary(documents: DataFrame, vocabulary: str, id_bytes: int) -> bytes:
    """Dictionary learned from the id arrays of a bounded number of texts; empty if these are too few."""
    total = documents.count()
    if not total:
        return b""
    some = documents.where(F.length("text").between(1, SAMPLE_CHARACTERS)).sample(min(1.0, SAMPLE_TEXTS / total), seed=7)
    samples = text_encoder(vocabulary, id_bytes)([r["text"] for r in some.select("text").collect()])
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, samples)) // 8), samples).as_bytes()
    except zstandard.ZstdError:  # the library needs some hundred samples
        return b""


def _compression(dictionary: bytes) -> dict:
    if not dictionary:
        return {}
    shared = zstandard.ZstdCompressionDict(dictionary)
    shared.precompute_compress(level=LEVEL)
    return {"dict_data": shared}


def _writer(vocabulary: str, dictionary: bytes, end_id: int, id_bytes: int):
    digest, end = sha256(dictionary).hexdigest(), end_id.to_bytes(id_bytes, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(vocabulary, id_bytes)
        compressor = zstandard.ZstdCompressor(level=LEVEL, **_compression(dictionary))
        before, ids, frames, sizes = 0, [], [], []

        def block(shard: int) -> pa.RecordBatch:
            nonlocal before, ids, frames, sizes
            ends, tokens = np.cumsum([len(f) for f in frames]), np.cumsum(sizes)
            known = [i for i in ids if i is not None]
            row = {"shard": shard, "before": before, "first_id": min(known, default=None), "last_id": max(known, default=None), "dictionary": digest,
                   "doc_ids": ids, "ends": ends.tolist(), "token_ends": tokens.tolist(), "frames": b"".join(frames)}
            before, ids, frames, sizes = before + int(tokens[-1]), [], [], []
            return pa.RecordBatch.from_pylist([row], _BLOCK_TYPE)

        shard, held = 0, 0
        for batch in batches:
            texts = batch.column("text")
            for lo, hi in slices(texts, _AT_A_TIME):
                encoded = encode(texts.slice(lo, hi - lo).fill_null("").to_pylist())
                for doc, number, found in zip(batch.column("doc_id")[lo:hi].to_pylist(), batch.column("shard")[lo:hi].to_pylist(), encoded, strict=True):
                    shard = number
                    ids.append(doc)
                    frames.append(compressor.compress(found + end))
                    sizes.append(len(found) // id_bytes + 1)
                    held += len(frames[-1])
                    if held >= BLOCK_BYTES:
                        yield block(shard)
                        held = 0
        if ids:
            yield block(shard)

    return write


_LIST = pa.list_(pa.int64())
_BLOCK_TYPE = pa.schema([("shard", pa.int32()), ("before", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64()), ("dictionary", pa.string()),
                         ("doc_ids", _LIST), ("ends", _LIST), ("token_ends", _LIST), ("frames", pa.binary())])


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Encode ``text`` of every document, add ``end_id``, and store the ids in ``folder`` by ascending ``doc_id``.

    Null texts count as empty.  Rows that repeat an id are all stored; rows without an
    id come first.  Other columns are ignored.  An empty table gives an empty store.
    ``folder`` must not hold a store yet.
    """
    spark = documents.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = file.read()
    id_bytes = 2 if vocabulary_size(vocabulary) <= 1 << 16 else 4
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    dictionary = train_dictionary(documents, vocabulary, id_bytes)
    spark.createDataFrame([(sha256(dictionary).hexdigest(), dictionary, id_bytes)], "hash string, dictionary binary, id_bytes int").coalesce(1).write.parquet(f"{folder}/dictionary")
    # The texts are dealt out before they are encoded, so that each is encoded once.
    order = [F.col("doc_id"), F.xxhash64("text")]
    dealt = documents.repartitionByRange(*order).sortWithinPartitions(*order)
    blocks = dealt.select("doc_id", "text", F.spark_partition_id().alias("shard")).mapInArrow(_writer(vocabulary, dictionary, end_id, id_bytes), BLOCKS)
    blocks.write.option("compression", "none").parquet(f"{folder}/blocks")

    sizes = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks").groupBy("shard").agg(F.max(F.col("before") + F.element_at("token_ends", -1)).alias("n"))
    starts, before = [], 0
    for shard, n in sizes.orderBy("shard").collect():  # one row for each task of the write
        starts.append((shard, before))
        before += n
    spark.createDataFrame(starts, "shard int, start long").coalesce(1).write.parquet(f"{folder}/shards")


def vocabulary_size(vocabulary: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_str(vocabulary).get_vocab_size()


def read_token_files(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (unsigned little-endian 32-bit).

    With ``doc_ids``, a short list, only the blocks that can hold them are read and only
    these documents are decompressed.
    """
    digest, dictionary, id_bytes = spark.read.parquet(f"{folder}/dictionary").first()
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        blocks = blocks.where(reduce(or_, [F.lit(i).between(F.col("first_id"), F.col("last_id")) for i in wanted], F.lit(False)))
    # One small row for each task of the write.
    placed = blocks.join(F.broadcast(spark.read.schema("shard int, start long").parquet(f"{folder}/shards")), "shard")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(**_compression(bytes(dictionary)))
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at] for name in batch.schema.names}
                if row["dictionary"].as_py() != digest:
                    raise ValueError(f"{folder} holds blocks of another dictionary than its own")
                frames = memoryview(row["frames"].as_buffer())
                ends, tokens = ([0, *row[name].as_py()] for name in ("ends", "token_ends"))
                some = [i for i, doc in enumerate(row["doc_ids"].as_py()) if wanted is None or doc in wanted]
                first = row["start"].as_py() + row["before"].as_py()
                for lo in range(0, len(some), 256):
                    part = some[lo:lo + 256]
                    ids = [np.frombuffer(decompressor.decompress(frames[ends[i]:ends[i + 1]]), f"<u{id_bytes}").astype("<u4").tobytes() for i in part]
                    yield pa.RecordBatch.from_arrays(
                        [row["doc_ids"].values.take(pa.array(part, pa.int64())), pa.array([first + tokens[i] for i in part], pa.int64()),
                         pa.array([tokens[i + 1] - tokens[i] for i in part], pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return placed.mapInArrow(read, DOCUMENTS)
