"""Vectorised word splitting and hashing of Arrow text columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. All work is done on the column's byte buffer, so a task spends a few
nanoseconds per byte and creates no Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes that end a word.
SPACES = b" \t\n\v\f\r"
#: Text bytes handled at once; a longer text is handled on its own.
BLOCK_BYTES = 2 << 20

_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass
class Words:
    """The words of a block of texts, in order of appearance."""

    data: np.ndarray  #: bytes of the texts, one after another
    bounds: np.ndarray  #: where each text begins in ``data``; one more for the end
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  #: index of each text's first word; one more for the end


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into (first row, slice) parts of at most ``limit`` bytes, or one row."""
    texts = texts.fill_null("").cast(pa.large_string())
    bounds = _offsets(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        yield at, texts.slice(at, to - at)
        at = to


def _offsets(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]


def split(texts: pa.Array, lower: bool = False) -> Words:
    """Words of a large_string column without nulls; ``lower`` turns A-Z into a-z first."""
    bounds = _offsets(texts)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[bounds[0] : bounds[-1]] if buffer is not None else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True  # a word does not run on into the next text
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return Words(_LOWER[data] if lower else data, bounds, start, end, np.searchsorted(start, bounds))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes give equal hashes anywhere."""
    if not len(start):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=sums[1:])
    return mixed((sums[end] - sums[start]) * _powers(_INVERSE, len(data) + 1)[start])


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words, A-Z lower-cased.

    A text with fewer words has its whole word sequence as its only member; a text
    without words has none.
    """
    words = split(texts, lower=True)
    hashes = span_hashes(words.data, words.start, words.end)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    runs = np.zeros(len(hashes), np.uint64)
    for k, factor in enumerate(_powers(_BASE, size + 1)[1:]):
        runs += padded[k : k + len(hashes)] * factor
    runs = mixed(runs)
    sets = []
    for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if last - first >= size:
            sets.append(np.unique(runs[first : last - size + 1]))
        elif last > first:
            whole = (hashes[first:last] * _powers(_BASE, last - first + 1)[1:]).sum(dtype=np.uint64)
            sets.append(mixed(np.array([whole + np.uint64(last - first)], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
