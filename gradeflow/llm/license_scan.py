"""Find license notices in texts, with how much of the notice is there and where.

Notices are fingerprinted by winnowing: of every few consecutive word runs the one
with the least hash is kept, so any longer stretch that a text shares with a notice
holds a kept run.  Those runs form an inverted index, in which every run of every
text is looked up; each hit is confirmed by aligning the notice with the text in a
narrow band around it.  Edited words are allowed, but not in what tells licenses apart:
the names and versions in the text must be those of the notice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gradeflow.llm.decontamination import MATCH, Seeds, align
from gradeflow.llm.words import slices, split_words, window_hashes, windows_inside

RUN_WORDS = 3
#: Of so many consecutive runs the one with the least hash is indexed.
WINDOW = 2
BAND = 4
LEAST_COVERAGE = 0.8
#: Words that tell one license from another, and version numbers.
_NAMES = re.compile(r"\b(?:affero|lesser|library|general|apache|mozilla|mit|cc|attribution|non-?commercial|no-?deriv\w*|share-?alike|nc|nd|sa)\b|\bv?(\d+(?:\.\d+)*)\b")
FOUND = "doc_id long, license string, coverage double, start_word int, end_word int"

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. """
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. """
_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.
IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_BEGINS = ("This work is licensed", "Licensed")
_GNU = (("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"))
_CREATIVE_COMMONS = (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

#: Common notices, and the whole text of short licenses, by SPDX identifier.
NOTICES = (
    *((name, f"{begin} under the GNU {kind} Public License, version {version}.") for name, kind, version in _GNU for begin in _BEGINS),
    *((f"CC-{name}-{version[:3]}", f"{begin} under a Creative Commons {kind} {version} License.")
      for name, kind in _CREATIVE_COMMONS for version in ("4.0 International", "3.0 Unported") for begin in _BEGINS),
    *((name, f"you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
      for name, kind, version in _GNU),
    ("BSD-2-Clause", _BSD + _BSD_WARRANTY),
    ("BSD-3-Clause", _BSD + _BSD_NAMES + _BSD_WARRANTY),
    ("MIT", _MIT),
    ("ISC", _ISC),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)


def winnow(hashes: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Places of the least hash of each ``window`` consecutive ones."""
    size = min(window, len(hashes))
    if not size:
        return np.zeros(0, np.int64)
    view = np.lib.stride_tricks.sliding_window_view(hashes, size)
    return np.unique(view.argmin(1) + np.arange(len(view)))


def names_in(text: str) -> list[str]:
    """License names and versions in ``text``, in order; none if it names no license."""
    found = [(m[1] or m[0].replace("-", "")[:7], m[1] is None) for m in _NAMES.finditer(text.lower())]
    return [re.sub(r"(\.0)+$", "", name) for name, _ in found] if any(named for _, named in found) else []


def find_licenses(documents: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """One row for each notice found: ``coverage`` (share of its words that align) and its span in words.

    A notice that names a license is found only where the text gives the same names and
    versions.  Spans count from 0, ends excluded.  Of notices that overlap, the one with the best
    alignment comes out; repeats in one text come out once each.  Null and empty texts hold none; notices of
    fewer than three words are never found.
    """
    words = split_words(pa.array([text for _, text in notices], pa.string()), lower=True)
    each = [words.hashes[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
    runs = [window_hashes(x, RUN_WORDS) for x in each]
    places = [winnow(r) for r in runs]
    hashes = np.concatenate([np.zeros(0, np.uint64), *(r[p] for r, p in zip(runs, places, strict=True))])
    order = np.argsort(hashes, kind="stable")
    index = Seeds(hashes[order], np.repeat(np.arange(len(each)), [len(p) for p in places])[order], np.concatenate([np.zeros(0, np.int64), *places])[order])
    names = [(name, names_in(text)) for name, text in notices]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column(0).to_pylist(), []
            for lo, hi in slices(batch.column(1)):
                rows += [(ids[lo + doc], *rest) for doc, *rest in _notices_in(batch.column(1).slice(lo, hi - lo), names, each, index)]
            kinds = {"doc_id": pa.int64(), "license": pa.string(), "coverage": pa.float64(), "start_word": pa.int32(), "end_word": pa.int32()}
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())], list(kinds))

    return documents.select("doc_id", "text").mapInArrow(scan, FOUND)


def _notices_in(texts: pa.Array, names: list[tuple[str, list[str]]], notices: list[np.ndarray], index: Seeds) -> list[tuple]:
    words = split_words(texts, lower=True)
    inside = np.flatnonzero(windows_inside(words, RUN_WORDS))
    at, seed = index.find(window_hashes(words.hashes, RUN_WORDS)[inside])
    at, found = inside[at], []
    doc = np.searchsorted(words.bounds, at, side="right") - 1
    for which in np.unique(index.items[seed]):
        own, size, (name, wanted) = index.items[seed] == which, len(notices[which]), names[which]
        start = np.unique(np.stack([doc[own], at[own] - index.places[seed[own]]], 1), axis=0)
        least = LEAST_COVERAGE * MATCH * size
        for lo in range(0, len(start), step := max(1, min(4096, 8_000_000 // (size * (size + 2 * BAND))))):
            part = start[lo:lo + step]
            place = part[:, 1:] - BAND + np.arange(size + 2 * BAND)
            there = (place >= words.bounds[part[:, 0]][:, None]) & (place < words.bounds[part[:, 0] + 1][:, None])
            windows = np.where(there, words.hashes[np.clip(place, 0, len(words.hashes) - 1)], np.uint64(0))
            # No alignment scores more than all words of the window that the notice has, too.
            enough = np.flatnonzero(MATCH * np.isin(windows, notices[which]).sum(1) >= least)
            for (owner, first), (score, a, b, from_word, to_word) in zip(part[enough], align(notices[which], windows[enough], BAND), strict=True):
                begin, end = words.bounds[owner:owner + 2]
                base = int(first - BAND - begin)
                # Changed words at either end are not aligned, but may be the version.
                lo, hi = max(begin, first - BAND + a - from_word), min(end, first - BAND + b + size - to_word)
                if score >= least and (not wanted or names_in(words.data[words.starts[lo]:words.ends[hi - 1]].tobytes().decode()) == wanted):
                    found.append((int(owner), -score, -score / (MATCH * size), base + a, base + b, name))
    best: dict[int, list[tuple]] = {}
    for owner, _, coverage, a, b, name in sorted(found):
        own = best.setdefault(owner, [])
        if all(b <= start or end <= a for *_, start, end in own):
            own.append((owner, name, -coverage, a, b))
    return [row for own in best.values() for row in own]
