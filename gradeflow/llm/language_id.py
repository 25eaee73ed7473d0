"""Language of whole texts, by string kernels.

Two texts are alike when they hold the same short byte sequences (1 to 3 bytes, how
often doesn't matter): their kernel is the number of shared sequences over the
geometric mean of how many each holds.  A few labelled landmark texts span the
kernel's space (Nyström), and kernel ridge regression separates each language from
the rest in it.  The kernel is linear in the presence of sequences, so landmarks
and regression fold into one matrix, and scoring is one product per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.words import mix, slices, text_bytes

#: Buckets of byte sequences.
WIDTH = 1 << 15
#: Labelled texts of each language used to fit, picked by a hash of their id; the first are landmarks.
SAMPLE_PER_LANGUAGE = 400
LANDMARKS = 40
RIDGE = 1e-3
UNKNOWN = "und"

#: ASCII bytes other than letters count as space, A-Z as a-z.
_FOLD = np.array([b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32


def presence(texts: pa.Array) -> np.ndarray:
    """Which byte sequences each text holds, scaled to unit length."""
    data, bounds = text_bytes(texts)
    data, seen = _FOLD[data].astype(np.uint64), np.zeros((len(texts), WIDTH), bool)
    owner = np.repeat(np.arange(len(texts)) * WIDTH, np.diff(bounds))
    code = data.copy()
    for size in (1, 2, 3):
        n = len(data) - size + 1
        if n <= 0:
            break
        if size > 1:
            code = (code[:n] << np.uint64(8)) | data[size - 1:]
        bucket = (mix(code + np.uint64(size << 32)) >> np.uint64(64 - 15)).astype(np.int64)
        whole = owner[:n] == owner[size - 1:]
        seen.reshape(-1)[(owner[:n] + bucket)[whole]] = True
    held = seen.astype(np.float32)
    return held / np.sqrt(np.maximum(seen.sum(1, keepdims=True), 1)).astype(np.float32)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Place of the likeliest language of each text, and its share (0 to 1)."""
        margins = (presence(texts) @ self.weights).astype(np.float64)
        odds = np.exp(8 * (margins - margins.max(1, keepdims=True)))
        return margins.argmax(1), 1 / odds.sum(1)


def train(texts: pa.Array, languages: list[str]) -> LanguageModel:
    """Fit on labelled texts; the first ``LANDMARKS`` of each language are landmarks."""
    names = sorted(set(languages))
    held = np.concatenate([presence(texts.slice(lo, hi - lo)) for lo, hi in slices(texts)])
    kind = np.array([names.index(x) for x in languages])
    marks = held[np.sort(np.concatenate([np.flatnonzero(kind == k)[:LANDMARKS] for k in range(len(names))]))]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    good = values > 1e-6 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    mapped = (held @ marks.T).astype(np.float64) @ root
    wanted = np.where(kind[:, None] == np.arange(len(names)), 1.0, -1.0)
    balance = (1 / np.bincount(kind))[kind][:, None]
    ridge = np.linalg.solve(mapped.T @ (balance * mapped) + RIDGE * np.eye(mapped.shape[1]), mapped.T @ (balance * wanted))
    return LanguageModel(names, (marks.T @ (root @ ridge)).astype(np.float32))


def fit_languages(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fit on at most ``per_language`` texts of each language; None without any.

    Texts come from rows with a non-null ``lang`` and a letter in ``text``.
    """
    known = documents.select("doc_id", "lang", "text").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    names = [r["lang"] for r in known.select("lang").distinct().collect()]
    rows = [known.where(F.col("lang") == name).orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(per_language).toArrow() for name in sorted(names)]
    if not rows:
        return None
    table = pa.concat_tables(rows)
    return train(table["text"].combine_chunks(), table["lang"].to_pylist())


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row.

    Null texts, texts without a letter, and all texts if there is no model, get
    ``und`` and the score 0.
    """
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for lo, hi in slices(batch.column(1)):
                texts = batch.column(1).slice(lo, hi - lo)
                letters = [has_letter(t) for t in texts.to_pylist()]
                best, share = model.predict(texts) if model else (np.zeros(len(texts), int), np.zeros(len(texts)))
                names += [model.languages[k] if model and ok else UNKNOWN for k, ok in zip(best, letters, strict=True)]
                scores += [float(s) if model and ok else 0.0 for s, ok in zip(share, letters, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(identify, "doc_id long, lang_pred string, score double")
