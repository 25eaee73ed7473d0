"""Toxicity of whole texts, from pieces of their words.

Each word is the average of the vectors of its character n-grams (3 to 5 bytes,
word edges included), each text the average of its distinct words, and a softmax
over two classes reads the text's vector.  Vectors and softmax are trained together.
Misspelt or inflected words that were never seen share n-grams with known ones.

As everything after the n-gram vectors is linear, a trained model comes down to
one number per n-gram; scoring reads each text once and never leaves its task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.words import mix, slices, span_hashes

SIZES = (3, 4, 5)
BUCKETS = 1 << 18
#: Labelled texts of each class used to fit the model, picked by a hash of their id.
SAMPLE_PER_CLASS = 2500
#: N-grams of fewer sample texts stay neutral.
LEAST_TEXTS = 3
#: Standard errors taken off an n-gram's log odds, and the first weight of what is left.
CHANCE = 2.0
START = 15.0
#: Neutral words added to every text's average, so that one odd word doesn't decide a short text.
NEUTRAL_WORDS = 10

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32
_FOLD[0x09:0x0E] = 0x20


@dataclass
class Grams:
    """N-grams of several texts: ``buckets[k]`` per byte place for size ``SIZES[k]``,
    and the places of each text's distinct words."""

    buckets: list[np.ndarray]
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def _grams(texts: list[bytes]) -> Grams:
    data = _FOLD[np.frombuffer(b" " + b" ".join(texts) + b" " * 6, dtype=np.uint8)]
    edges = np.concatenate([[1], 1 + np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)])
    inside = data != 0x20
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(np.searchsorted(starts, edges)))
    _, first = np.unique(mix(span_hashes(data, starts, ends) + owner), return_index=True)
    first.sort()
    starts, ends = starts[first], ends[first]
    n = len(data) - max(SIZES) + 1
    code, buckets = data[:n].astype(np.uint64), []
    for i in range(1, max(SIZES)):
        code = (code << np.uint64(8)) | data[i:i + n]
        if i + 1 in SIZES:
            buckets.append((mix(code) >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int32))
    return Grams(buckets, starts, ends, np.searchsorted(starts, edges))


def _gram_counts(g: Grams) -> np.ndarray:
    return sum(np.maximum(g.ends - g.starts + 3 - size, 0) for size in SIZES)


@dataclass
class ToxicityModel:
    """One weight per n-gram bucket and a bias; the score is their logistic."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of class 1 per text; a text without words gets the bias alone."""
        g = _grams(texts)
        total = np.zeros(len(g.starts))
        for size, buckets in zip(SIZES, g.buckets, strict=True):
            sums = np.concatenate([[0.0], np.cumsum(self.weights[buckets], dtype=np.float64)])
            stop = np.maximum(g.ends + 2 - size, g.starts - 1)
            total += sums[stop] - sums[g.starts - 1]
        by_word = np.concatenate([[0.0], np.cumsum(total / np.maximum(_gram_counts(g), 1))])
        words = np.diff(g.bounds) + NEUTRAL_WORDS
        logit = self.bias + (by_word[g.bounds[1:]] - by_word[g.bounds[:-1]]) / words
        return 1 / (1 + np.exp(-np.clip(logit, -60, 60)))


def _bags(texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per text its n-gram buckets and their shares of the average."""
    bags = []
    for text in texts:
        g = _grams([text])
        if not len(g.starts):
            bags.append((np.zeros(0, np.int32), np.zeros(0, np.float32)))
            continue
        share = 1 / (np.maximum(_gram_counts(g), 1) * (len(g.starts) + NEUTRAL_WORDS))
        ids, shares = [], []
        for size, buckets in zip(SIZES, g.buckets, strict=True):
            n = np.maximum(g.ends - g.starts + 3 - size, 0)
            first = np.repeat(g.starts - 1 - np.concatenate([[0], np.cumsum(n)[:-1]]), n)
            ids.append(buckets[first + np.arange(n.sum())])
            shares.append(np.repeat(share, n))
        found, back = np.unique(np.concatenate(ids), return_inverse=True)
        bags.append((found, np.bincount(back, np.concatenate(shares)).astype(np.float32)))
    spread = np.bincount(np.concatenate([ids for ids, _ in bags]), minlength=BUCKETS)
    return [(ids[common := spread[ids] >= LEAST_TEXTS], shares[common]) for ids, shares in bags]


def train(texts: list[bytes], labels: np.ndarray, width: int = 4, epochs: int = 3,
          rate: float = 5.0, seed: int = 7) -> ToxicityModel:
    """Fit n-gram vectors and softmax together by stochastic gradient steps.

    An n-gram's vector starts at how much oftener the texts of one class hold it,
    less what chance would explain: n-grams that say nothing, or that no text
    showed, start neutral.  With one class only, the score is constant and near
    that class; without any text it is below one half.
    """
    labels = np.asarray(labels, dtype=np.int64)
    if not len(labels) or labels.min() == labels.max():
        sure = (labels.sum() + 0.5) / (len(labels) + 1) if len(labels) else 0.25
        return ToxicityModel(np.zeros(BUCKETS, np.float32), float(np.log(sure / (1 - sure))))
    random = np.random.default_rng(seed)
    bags = _bags(texts)
    held = [np.bincount(np.concatenate([bags[i][0] for i in np.flatnonzero(labels == k)]), minlength=BUCKETS) + 0.5 for k in (0, 1)]
    odds = np.log(held[1] / held[0] * (np.sum(labels == 0) + 1) / (np.sum(labels == 1) + 1))
    odds = np.sign(odds) * np.maximum(np.abs(odds) - CHANCE * np.sqrt(1 / held[0] + 1 / held[1]), 0)
    vectors = np.zeros((BUCKETS, width), np.float32)
    vectors[:, 0] = odds
    softmax = random.normal(0, 0.5, (width, 2)).astype(np.float32)
    softmax[0] = -START, START
    bias = np.array([1.0, -1.0], np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(len(bags)):
            ids, shares = bags[i]
            hidden = shares @ vectors[ids]
            logits = hidden @ softmax + bias
            wrong = np.exp(logits - logits.max())
            wrong /= wrong.sum()
            wrong[labels[i]] -= 1
            vectors[ids] -= shares[:, None] * (step * (softmax @ wrong))
            softmax -= 0.002 * step * np.outer(hidden, wrong)
            bias -= 0.002 * step * wrong
    return ToxicityModel((vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit on at most ``per_class`` labelled texts of each class.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; others are left out).  The
    texts are picked by a hash of their id, so the same tables give the same model.
    """
    picked = None
    for kind in (0, 1):
        some = labels.where(F.col("toxic") == kind).select("doc_id", "toxic").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        picked = some if picked is None else picked.unionByName(some)
    # At most twice per_class ids are sent out and as many texts come back.
    rows = (documents.select("doc_id", F.col("text").cast("binary").alias("text")).where(F.col("text").isNotNull())
            .join(F.broadcast(picked), "doc_id").toArrow().sort_by([("doc_id", "ascending"), ("toxic", "ascending")]))
    return train(rows["text"].to_pylist(), rows["toxic"].to_numpy())


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """Score of a text column (0 to 1, higher is likelier toxic).

    Null and empty texts get the score of a text without words.
    """
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [model.score([t or b"" for t in texts.slice(lo, hi - lo).cast(pa.binary()).to_pylist()]) for lo, hi in slices(texts)]
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    return score(text)
