"""Passages that repeat themselves: all periodic runs of words, and texts without the repeats.

Many texts are searched at once. Their words are numbered and sorted into one suffix array, and
a wavelet tree over it finds the next place of a block of words within a range. Blocks of
2, 4, 8, ... words are looked up in the window after them: where a block comes back at once, the
distance is a candidate period, and where it comes back again and again, at equal distances, the
ends of these stretches give the candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.llm.words import blocks, mixed, span_hashes, split
from tickspark.session import ship_package

#: A run is at least this many words, and this many times its period, long.
LEAST_WORDS = 6
LEAST_TIMES = 4
#: Any run has each of its windows of this many words twice.
WINDOW = 5

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class WaveletTree:
    """Counts and ranks of the values in any range of an array, for many ranges at once."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(len(values)).bit_length())
        self.zeros, self.before = [], []  # for each bit, highest first: how many values lack it, in all and before each place
        for bit in range(self.bits - 1, -1, -1):
            lacks = (values >> bit) & 1 == 0
            self.before.append(np.append(0, np.cumsum(lacks)).astype(np.int32))
            self.zeros.append(int(self.before[-1][-1]))
            values = np.concatenate([values[lacks], values[~lacks]])

    def below(self, left: np.ndarray, right: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many values in each [left, right) are less than ``value``."""
        found = np.zeros(len(left), np.int64)
        for k, (zeros, before) in enumerate(zip(self.zeros, self.before, strict=True)):
            low, high = before[left], before[right]
            has = (value >> (self.bits - 1 - k)) & 1 == 1
            found += np.where(has, high - low, 0)
            left, right = np.where(has, zeros + left - low, low), np.where(has, zeros + right - high, high)
        return found

    def nth(self, left: np.ndarray, right: np.ndarray, nth: np.ndarray) -> np.ndarray:
        """The value that ``nth`` others in each [left, right) are less than; there must be one."""
        found = np.zeros(len(left), np.int64)
        for k, (zeros, before) in enumerate(zip(self.zeros, self.before, strict=True)):
            low, high = before[left], before[right]
            has = nth >= high - low
            nth = np.where(has, nth - (high - low), nth)
            found |= has.astype(np.int64) << (self.bits - 1 - k)
            left, right = np.where(has, zeros + left - low, low), np.where(has, zeros + right - high, high)
        return found


class Suffixes:
    """The suffix array of a sequence of numbers, with the rank of each block of 1, 2, 4, ... of them."""

    def __init__(self, values: np.ndarray):
        count = len(values)
        self.order = np.argsort(values, kind="stable")
        self.ranks = [self._rank(values[self.order])]
        while self.different < count:
            last, step = self.ranks[-1].astype(np.int64), 1 << (len(self.ranks) - 1)
            after = np.zeros(count, np.int64)
            after[: count - step] = last[step:] + 1
            both = last * (count + 1) + after
            self.order = np.argsort(both, kind="stable")
            self.ranks.append(self._rank(both[self.order]))

    def _rank(self, ordered: np.ndarray) -> np.ndarray:
        """For each place, where the blocks equal to its own begin in the sorted order."""
        new = np.append(True, ordered[1:] != ordered[:-1])
        self.different = int(new.sum())
        rank = np.empty(len(ordered), np.int32)
        rank[self.order] = np.maximum.accumulate(np.where(new, np.arange(len(ordered)), 0))
        return rank

    def same_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers from ``a`` on equal those from ``b`` on."""
        count, total = len(self.order), np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            x, y = a + total, b + total
            fits = np.maximum(x, y) + (1 << k) <= count
            same = fits & (self.ranks[k][np.where(fits, x, 0)] == self.ranks[k][np.where(fits, y, 0)])
            total += same.astype(np.int64) << k
        return total

    def same_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers before ``a`` equal those before ``b``, going back."""
        total = np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            x, y = a - total - (1 << k), b - total - (1 << k)
            fits = np.minimum(x, y) >= 0
            same = fits & (self.ranks[k][np.where(fits, x, 0)] == self.ranks[k][np.where(fits, y, 0)])
            total += same.astype(np.int64) << k
        return total


def find_runs(values: np.ndarray) -> np.ndarray:
    """(start, length, period) of all runs in a sequence of numbers, by start, then period."""
    count = len(values)
    if count < LEAST_WORDS:
        return np.zeros((0, 3), np.int64)
    suffixes = Suffixes(values)
    tree = WaveletTree(suffixes.order)
    found = []
    for level, rank in enumerate(suffixes.ranks):
        width = 1 << level
        # A run of a period from width to twice that, less one, has a whole block that comes back after the period.
        at = np.arange(0, count - width + 1, width)
        left = rank[at].astype(np.int64)
        right = left + np.bincount(rank, minlength=count)[left]
        more = right - left > 1
        at, left, right = at[more], left[more], right[more]
        low = tree.below(left, right, np.minimum(at + width, count))
        high = tree.below(left, right, np.minimum(at + 2 * width, count))
        near = high > low
        at, left, right, low, high = at[near], left[near], right[near], low[near], high[near]
        next_at = tree.nth(left, right, low)
        once = high - low == 1
        found.append(np.stack([at, next_at - at])[:, once])
        # Several places in one window lie a fixed step apart, in a stretch of that period. The run's period leads
        # from the stretch around the block to this one, so it joins their starts or their ends.
        at, next_at, step = at[~once], next_at[~once], tree.nth(left[~once], right[~once], low[~once] + 1) - next_at[~once]
        starts = suffixes.same_before(at, at + step) - suffixes.same_before(next_at, next_at + step)
        ends = suffixes.same_after(next_at, next_at + step) - suffixes.same_after(at, at + step)
        for shift in (starts, ends):
            period = next_at - at + shift
            fits = (period >= width) & (period < 2 * width)
            found.append(np.stack([at, period])[:, fits])
    at, period = np.concatenate(found, axis=1)
    fits = at + period < count
    at, period = at[fits], period[fits]
    start = at - suffixes.same_before(at, at + period)
    end = at + period + suffixes.same_after(at, at + period)
    long = end - start >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    first = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[: len(start)]  # longer periods of one stretch are multiples
    runs = np.stack([start, end - start, period], axis=1)[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def text_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """(text, start, length, period) of all runs in texts whose words are numbers; a text's begin at ``first``.

    Only stretches whose windows of ``WINDOW`` words all occur twice in their text are searched:
    a run lies within one of them, and in most texts there are none.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    count = len(words) - WINDOW + 1
    if count < 1:
        return np.zeros((0, 4), np.int64)
    window = text[:count].astype(np.uint64)
    for k in range(WINDOW):
        window = mixed(window * np.uint64(0x9E3779B97F4A7C15) + words[k : k + count])
    inside = np.flatnonzero(text[:count] == text[WINDOW - 1 :])
    order = inside[np.argsort(window[inside])]
    same = np.flatnonzero(window[order[1:]] == window[order[:-1]])
    twice = np.zeros(len(words) + 1, bool)
    twice[order[same]] = twice[order[same + 1]] = True
    edges = np.flatnonzero(np.diff(twice.astype(np.int8), prepend=0))
    begin, end = edges[::2], edges[1::2] + WINDOW - 1
    long = end - begin >= LEAST_WORDS
    begin, end = begin[long], end[long]
    # Stretches of two texts may touch, but never share a word: each window lies within one text.
    if not len(begin):
        return np.zeros((0, 4), np.int64)
    length = end - begin + 1  # each followed by a number of its own
    offset = np.cumsum(length) - length
    place = np.repeat(begin - offset, length) + np.arange(length.sum())
    _, numbers = np.unique(words[np.minimum(place, len(words) - 1)], return_inverse=True)
    numbers[offset + length - 1] = numbers.max() + 1 + np.arange(len(begin))
    runs = find_runs(numbers)
    which = np.searchsorted(offset, runs[:, 0], "right") - 1
    start = runs[:, 0] - offset[which] + begin[which]
    owner = text[start]
    return np.stack([owner, start - first[owner], runs[:, 1], runs[:, 2]], axis=1)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in blocks(batch.column(1)):
            words = split(texts)
            runs = text_runs(span_hashes(words.data, words.start, words.end), words.first)
            ends = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
            found, collapsed = [], []
            for k, text in enumerate(texts.to_pylist()):
                own = runs[ends[k] : ends[k + 1], 1:]
                kept = text.encode().split()
                if len(own):
                    repeats = np.zeros(len(kept) + 1, np.int64)
                    np.add.at(repeats, own[:, 0] + own[:, 2], 1)
                    np.add.at(repeats, own[:, 0] + own[:, 1], -1)
                    kept = [kept[i] for i in np.flatnonzero(np.cumsum(repeats[:-1]) == 0).tolist()]
                found.append([{"start": s, "length": n, "period": p} for s, n, p in own.tolist()])
                collapsed.append(b" ".join(kept).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(found, _RUNS), pa.array(collapsed, pa.string())], names=["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of ``docs`` (doc_id, text).

    A run is a longest stretch of words that repeat after ``period`` words, its smallest period; it has
    at least ``LEAST_WORDS`` words and ``LEAST_TIMES`` periods. ``runs`` holds all of a text's runs as
    (start, length, period), in words from 0, by start, then period. ``collapsed`` is the text with
    each run's first period only, its words joined by single spaces. A null text is empty, an empty one
    has no runs. Repeated rows stay; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_search, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """One row for each text: number of runs, the most repeated one, and digests of all runs and of the collapsed text.

    The most repeated run has the greatest length in periods; ties go to the smallest start, then period.
    """
    found = periodic_runs(docs)
    # Lengths in periods are compared exactly, as fractions.
    top = F.expr(
        "aggregate(slice(runs, 2, greatest(size(runs) - 1, 0)), get(runs, 0), (best, x) -> if(cast(x.length as decimal(19,0)) * best.period > cast(best.length as decimal(19,0)) * x.period, x, best))"
    )
    lines = F.array_join(F.transform("runs", lambda x: F.concat_ws(",", x["start"], x["length"], x["period"])), "\n")
    return found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
