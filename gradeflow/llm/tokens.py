"""Token ids of whole texts, equal to what the tokenizers library gives, in less time.

Most of the library's time goes into splitting texts and into words that it has seen
before.  Texts of common characters are therefore split here, by the vocabulary's own
rule, and each new part goes through the library's merge model once, together with
others.  Whatever isn't sure to be split alike goes to the library as it is.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np

_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Anything but characters that every version of Python and of the library puts into the same class.
_UNCOMMON = re.compile(rf"[^\t\n\r -~{_LETTERS}¡«»¿–—‘’“”…€]")
#: Parts of a text, by kind of vocabulary: with the space before them, and without any white space.
_BYTE_LEVEL = re.compile(rf" ?[{_LETTERS}]+|'(?:s|t|re|ve|m|ll|d)| ?[0-9]+| ?[^\s0-9{_LETTERS}]+|\s+(?!\S)|\s+")
_WORD_LEVEL = re.compile(rf"[{_LETTERS}]+|'(?:s|t|re|ve|m|ll|d)|[0-9]|[^\s0-9{_LETTERS}]+")
#: The rule that a word-level vocabulary's file states for ``_WORD_LEVEL``.
_WORD_RULE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Between a word and a space, where no part of either vocabulary goes on.
_GAP = re.compile(r"(?<=\S)(?= )")
#: Characters split at a time, parts merged in one call, and parts remembered before starting anew.
_PORTION, _TOGETHER, _KNOWN = 1 << 20, 256, 600_000


def _byte_letters() -> dict[int, int]:
    """The printable character that stands for each byte in the vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: b for b in plain} | {b: 256 + i for i, b in enumerate(others)}


def _splitting(spec: dict) -> tuple[re.Pattern | None, bool]:
    """The pattern that splits like the vocabulary does, if there is one, and whether letters are lowered first."""
    before, changes = spec["pre_tokenizer"] or {}, spec["normalizer"] or {}
    if before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"] and not changes:
        return _BYTE_LEVEL, False
    rules = [step.get("pattern", {}).get("Regex") for step in before.get("pretokenizers", [])]
    if rules == [_WORD_RULE, None] and [step["type"] for step in changes.get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]:
        return _WORD_LEVEL, True
    return None, False


def _portions(text: str) -> Iterator[str]:
    """A text in pieces of bounded size, as far as it has gaps between words."""
    at = 0
    while len(text) - at > _PORTION and (gap := _GAP.search(text, at + _PORTION)):
        yield text[at:gap.start()]
        at = gap.start()
    yield text[at:]


def text_encoder(vocabulary: str, id_bytes: int = 4) -> Callable[[list[str]], list[bytes]]:
    """A function that gives the ids of each text, as little-endian unsigned numbers of ``id_bytes``.

    ``vocabulary`` is the content of a tokenizers file.  No special tokens are added;
    those written out in a text count as such, as in the library.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer, pre_tokenizers

    spec, library = json.loads(vocabulary), Tokenizer.from_str(vocabulary)
    pattern, lower = _splitting(spec)
    kind, letters, known = np.dtype(f"<u{id_bytes}"), _byte_letters(), {}
    special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or "(?!)")
    newline = chr(letters[ord("\n")])
    merges, lines = Tokenizer(library.model), Tokenizer(library.model)
    lines.pre_tokenizer = pre_tokenizers.Split(newline, "isolated")
    between = merges.encode(newline, add_special_tokens=False).ids

    def learn(parts: list[str]) -> None:
        """Merge new parts: many to a line, with newlines between them; those with a newline of their own alone."""
        spelled = [p.encode().decode("latin-1").translate(letters) for p in parts]
        alone = [i for i, p in enumerate(spelled) if newline in p]
        for i, found in zip(alone, merges.encode_batch_fast([spelled[i] for i in alone], add_special_tokens=False), strict=True):
            known[parts[i]] = np.array(found.ids, kind).tobytes()
        rest = [i for i, p in enumerate(spelled) if newline not in p] if alone else range(len(parts))
        groups = [rest[i:i + _TOGETHER] for i in range(0, len(rest), _TOGETHER)]
        for group, found in zip(groups, lines.encode_batch_fast([newline.join([spelled[i] for i in g]) for g in groups], add_special_tokens=False), strict=True):
            ids = np.array(found.ids, kind)
            ends, data, at = [*np.flatnonzero(ids == between[0]).tolist(), len(ids)], ids.tobytes(), 0
            for i, end in zip(group, ends, strict=True):
                known[parts[i]] = data[at * id_bytes:end * id_bytes]
                at = end + 1

    def by_library(texts: list[str]) -> list[bytes]:
        return [np.array(found.ids, kind).tobytes() for found in library.encode_batch_fast(texts, add_special_tokens=False)]

    def by_parts(texts: list[str]) -> list[bytes]:
        split = [pattern.findall(text) for text in texts]
        new = set().union(*split).difference(known)
        if len(known) + len(new) > _KNOWN:
            known.clear()
            new = set().union(*split)
        learn(list(new))
        return [b"".join(map(known.__getitem__, parts)) for parts in split]

    def encode(texts: list[str]) -> list[bytes]:
        if not pattern or len(between) != 1:
            return by_library(texts)
        pieces = [[text] if special.search(text) else list(_portions(text)) for text in texts]
        flat = [piece for some in pieces for piece in some]
        plain = [piece.lower() for piece in flat] if lower else flat
        common = [not _UNCOMMON.search(p) and not special.search(p) for p in plain]
        ids = iter(by_parts([p for p, c in zip(plain, common, strict=True) if c]))
        others = iter(by_library([p for p, c in zip(flat, common, strict=True) if not c]))
        done = [next(ids if c else others) for c in common]
        ends = np.cumsum([len(some) for some in pieces]).tolist()
        return [b"".join(done[end - len(some):end]) for some, end in zip(pieces, ends, strict=True)]

    return encode
