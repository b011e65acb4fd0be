"""Token ids of whole texts, each distinct word encoded once per worker."""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import tiktoken

from tickspark.llm.words import span_hashes, split

#: White space beyond ASCII (and control characters some engines count as such): such texts are encoded whole.
_OTHER_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u207f\u3000\ufeff]")
_OTHER_SPACE_BYTES = re.compile(rb"[\x1c-\x1f]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe1\xa0\x8e|\xe2\x80|\xe2\x81|\xe3\x80\x80|\xef\xbb\xbf")
#: Distinct words kept; then the store starts anew.
_MOST_KEPT = 1_000_000
#: How byte-level vocabularies with this alphabet cut a text before merging bytes.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_vocabulary(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a tokenizer's JSON file.

    Its file writes each byte as a character: printable ones as themselves, the others, in
    order, as the characters from U+0100 on. Ids grow with the order of merges.
    """
    with open(path, encoding="utf-8") as file:
        known = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [x for x in range(256) if x not in plain]
    byte_of = {chr(x): x for x in plain} | {chr(256 + k): x for k, x in enumerate(others)}
    special = {x["content"]: x["id"] for x in known["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in word): k for word, k in known["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding("byte_level", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Encodes texts with a byte-level vocabulary, special tokens' strings as those tokens.

    The tokenizer never joins a word with the white space after it, so a text's ids are
    those of its words, each with the white space before it, one after another.
    """

    def __init__(self, path: str):
        self.vocabulary = byte_vocabulary(path)
        self._clear()

    def _clear(self) -> None:
        self.place: dict[int, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.first = np.zeros(1 << 14, np.int64)
        self.count = np.zeros(1 << 14, np.int64)
        self.used = 0

    def _ids(self, text: str) -> list[int]:
        if any(x in text for x in self.vocabulary.special_tokens_set):
            return self.vocabulary.encode(text, allowed_special="all")
        return self.vocabulary.encode_ordinary(text)

    def _learn(self, hashes: list[int], texts: list[str]) -> None:
        for start in range(0, len(texts), 10_000):
            found = [self._ids(x) for x in texts[start : start + 10_000]]
            sizes = np.array([len(x) for x in found], np.int64)
            at, total = len(self.place), int(sizes.sum())
            while len(self.first) < at + len(found):
                self.first, self.count = (np.concatenate([x, np.zeros_like(x)]) for x in (self.first, self.count))
            while len(self.ids) < self.used + total:
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.first[at : at + len(found)] = self.used + np.cumsum(sizes) - sizes
            self.count[at : at + len(found)] = sizes
            self.ids[self.used : self.used + total] = np.concatenate([np.array(x, np.uint32) for x in found])
            self.place.update(zip(hashes[start : start + 10_000], range(at, at + len(found)), strict=True))
            self.used += total

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text of a large_string column without nulls."""
        words = split(texts)
        raw = words.data.tobytes()
        # A word's piece begins where the word before it ends; white space at a text's end is a piece too.
        start = np.concatenate([words.end, words.bounds[:-1]])
        start.sort()
        end = np.append(start[1:], len(raw))
        keep = end > start
        start, end = start[keep], end[keep]
        hashes, example, which = np.unique(span_hashes(words.data, start, end), return_index=True, return_inverse=True)
        if len(self.place) > _MOST_KEPT:
            self._clear()
        names = hashes.tolist()
        new = [k for k, x in enumerate(names) if x not in self.place]
        if new:
            spans = zip(start[example[new]].tolist(), end[example[new]].tolist(), strict=True)
            self._learn([names[k] for k in new], [raw[a:b].decode("utf-8", "replace") for a, b in spans])
        place = np.array([self.place[x] for x in names], np.int64)[which]
        count = self.count[place]
        ids = self.ids[np.arange(count.sum()) + np.repeat(self.first[place] - np.cumsum(count) + count, count)]
        ends = np.concatenate([[0], np.cumsum(count)])[np.searchsorted(start, words.bounds)]
        found = [ids[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
        if _OTHER_SPACE_BYTES.search(raw):
            for k, text in enumerate(texts.to_pylist()):
                if _OTHER_SPACE.search(text):
                    found[k] = np.array(self._ids(text), np.uint32)
        return found


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This process's encoder for ``path``; a reused worker keeps the words it knows."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]
