"""Language-model scores from a hierarchical Pitman-Yor process.

Words are customers of restaurants. The word before tells which of 65,536 restaurants a word
goes to; with more preceding words than that, some share one. All restaurants order new dishes
from one parent, which draws from all known words and one more alike. A customer joins a table
that has its dish or opens a new one, which sends a customer to the parent. The customers are
seated several times, each time given the parent's probabilities and the restaurants' sizes of
the time before, and predictions are averaged over these samples.

All pairs with the same second word are counted and seated together, as arrays of a range of
word hashes; a frequent word has no more pairs than there are restaurants. So a sample is one
pass over the counts without a shuffle, and only one sum for each restaurant comes to the
driver. Texts send their pairs to the ranges and get back sums for each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.llm.storage import small_batches, stored
from tickspark.llm.words import blocks, mixed, span_hashes, split
from tickspark.session import ship_package
from tickspark.sources.tables import table_path

#: Discount and strength of the restaurants, then of their parent.
DISCOUNT, STRENGTH = (0.7, 0.7), (1.0, 1000.0)
#: Samples thrown away at first, and samples that predictions are averaged over.
BURN_IN, SAMPLES = 2, 3
#: Restaurants; a preceding word's hash tells which is its own.
RESTAURANTS = 1 << 16
#: Bytes of text for each range of word hashes, and pairs gathered before they are summed.
RANGE_BYTES, GATHERED = 16 << 20, 2 << 20
#: The end of a text, counted as a word; it is also the word before a text's first.
_END = np.uint64(0x5851F42D4C957F28)
_CELLS = "range long, block long, word binary, pairs binary, context binary, n binary, places binary, uses long"


class Pairs(NamedTuple):
    """Pairs of words in the order of word and context: each word once, with its number of pairs."""

    word: np.ndarray
    pairs: np.ndarray
    context: np.ndarray
    n: np.ndarray


class Sample(NamedTuple):
    """What all ranges need to know of a sample."""

    opening: np.ndarray  #: weight of a new table in each restaurant
    fresh: float  #: weight of a new word in the parent
    customers: int  #: customers of the parent


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(context, word, row) of all words and ends; a context is the restaurant of the word before."""
    words = split(texts, lower=True)
    row = np.repeat(np.arange(len(texts)), np.diff(words.first) + 1)
    inside = np.diff(row, append=len(texts)) == 0
    word = np.full(len(row), _END)
    hashes = []
    for low in range(0, len(words.start), 1 << 17):  # hashing takes much memory for each byte
        start, end = words.start[low : low + (1 << 17)], words.end[low : low + (1 << 17)]
        hashes.append(span_hashes(words.data[start[0] : end[-1]], start - start[0], end - start[0]))
    word[inside] = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    return np.append(_END, word[:-1]) >> np.uint64(48), word, row


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The values between each two bounds as bytes."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _cells(docs: DataFrame, ranges: int, places: bool) -> DataFrame:
    """The pairs of each block of texts, one row for each range of word hashes.

    With ``places``, each use of a pair has its text's place in the block, and a row with a
    negative range has the block's doc_ids and numbers of words.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at, texts in blocks(batch.column(1), 4 << 20):
                for low in range(0, len(texts), 65536):
                    own = texts.slice(low, 65536)
                    context, word, row = _tokens(own)
                    vocabulary, index = np.unique(word, return_inverse=True)
                    uses = np.sort(index.astype(np.uint64) << np.uint64(32) | context << np.uint64(16) | row.astype(np.uint64))
                    pair = uses >> np.uint64(16)
                    first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
                    pair, first = pair[first], np.append(first, len(uses))
                    pairs = np.bincount((pair >> np.uint64(16)).astype(np.int64), minlength=len(vocabulary))
                    part = ((vocabulary >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
                    part, words = np.unique(part, return_index=True)
                    words = np.append(words, len(vocabulary))
                    ends = np.append(0, np.cumsum(pairs))[words]
                    where = _binary(uses.astype("<u2"), first[ends]) if places else pa.nulls(len(part), pa.binary())
                    columns = [
                        pa.array(part), pa.array(np.full(len(part), block)), _binary(vocabulary, words), _binary(pairs.astype("<u4"), words),
                        _binary(pair.astype("<u2"), ends), _binary(np.diff(first).astype("<u4"), ends), where, pa.array(np.diff(first[ends])),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names=names)
                    if places:
                        ids = batch.column(0).slice(at + low, len(own))
                        valid = ids.is_valid().to_numpy(zero_copy_only=False)
                        head = [-1 - block, block, ids.fill_null(0).to_numpy().tobytes(), valid.tobytes(), None, np.bincount(row, minlength=len(own)).tobytes(), None, len(row)]
                        yield pa.RecordBatch.from_arrays([pa.array([x], column.type) for x, column in zip(head, columns, strict=True)], names=names)
                    block += 1

    names = [x.split()[0] for x in _CELLS.split(", ")]
    return docs.select("doc_id", "text").mapInArrow(cut, _CELLS)


def _read(batch: pa.RecordBatch, k: int, kind: str = "<u4") -> Pairs:
    return Pairs(*(np.frombuffer(batch.column(c)[k].as_buffer(), t) for c, t in zip(range(2, 6), ("<u8", "<u4", "<u2", kind), strict=True)))


def merged(parts: list[Pairs]) -> Pairs:
    """The sum of several counts."""
    word, pairs, context, n = (np.concatenate(x) for x in zip(*parts, strict=True))
    word, at = np.unique(word, return_inverse=True)
    key = np.repeat(at.astype(np.uint64) << np.uint64(16), pairs) | context
    order = np.argsort(key)
    key = key[order]
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    key, n = key[starts], np.add.reduceat(n[order].astype(np.int64), starts)
    return Pairs(word, np.bincount((key >> np.uint64(16)).astype(np.int64), minlength=len(word)), key.astype("<u2"), n)


def _pair_counts(docs: DataFrame, ranges: int) -> DataFrame:
    """All pairs of words and how often they come, one row for each range of word hashes."""

    def row(part: int, parts: list[Pairs]) -> pa.RecordBatch:
        word, pairs, context, n = merged(parts)
        values = [part, -1, word.tobytes(), pairs.astype("<u4").tobytes(), context.tobytes(), n.tobytes(), None, int(n.sum())]
        types = [pa.int64()] * 2 + [pa.binary()] * 5 + [pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(values, types, strict=True)], names=names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, parts, size, limit = None, [], 0, GATHERED
        for batch in batches:
            for k, part in enumerate(batch.column(0).to_pylist()):
                if part != last and parts:
                    yield row(last, parts)
                    parts, size, limit = [], 0, GATHERED
                last = part
                parts.append(_read(batch, k))
                size += len(parts[-1].n)
                if size > limit:
                    parts = [merged(parts)]
                    size = len(parts[0].n)
                    limit = size + max(size, GATHERED)
        if parts:
            yield row(last, parts)

    names = [x.split()[0] for x in _CELLS.split(", ")]
    return _cells(docs, ranges, places=False).repartition(ranges, "range").sortWithinPartitions("range").mapInArrow(count, _CELLS)


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, seed: np.ndarray) -> np.ndarray:
    """Tables that each dish's customers take up when they come one after another.

    ``opening`` weighs a new table. From the 64th customer on they come in groups of a 32nd of
    those seated, so the work grows with the logarithm of a dish's customers.
    """
    tables = np.minimum(customers, 1)
    at = np.flatnonzero(customers > 1)
    here, total, weight, seed = np.ones(len(at), np.int64), customers[at], opening[at], seed[at]
    open_ = np.ones(len(at), np.int64)
    while len(at):
        group = np.minimum(np.maximum(here // 32, 1), total - here)
        chance = weight / (weight + here - discount * open_)
        seed = mixed(seed + np.uint64(0x9E3779B97F4A7C15))
        open_ = open_ + (group * chance + (seed >> np.uint64(11)) * 2.0**-53).astype(np.int64)
        here = here + group
        tables[at] = open_
        more = here < total
        at, here, total, weight, seed, open_ = (x[more] for x in (at, here, total, weight, seed, open_))
    return tables


def seatings(counts: Pairs, samples: list[Sample]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
    """(tables of each pair, the parent's tables of each word, its probability there) in each sample.

    A sample follows from those before, so it is drawn again, always alike, wherever it is
    needed. One more than ``samples`` is drawn, up to the last; it has no probabilities yet.
    """
    index = np.repeat(np.arange(len(counts.word)), counts.pairs)
    starts = np.append(0, np.cumsum(counts.pairs[:-1], dtype=np.int64))
    many = np.flatnonzero(counts.n > 1)
    context, index = counts.context[many], index[many]
    seed = mixed((context.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) + counts.word[index])
    tables, above, chance = np.ones(len(counts.n), np.int64), np.ones(len(counts.word), np.int64), None
    for k in range(BURN_IN + SAMPLES + 1):
        if k:
            tables = tables.copy()
            tables[many] = seat(counts.n[many], samples[k - 1].opening[context] * chance[index], DISCOUNT[0], mixed(seed + np.uint64(k)))
        customers = np.add.reduceat(tables, starts)
        if k:
            above = seat(customers, np.full(len(customers), samples[k - 1].fresh), DISCOUNT[1], mixed(counts.word + np.uint64(k)))
        if k == len(samples):
            yield tables, above, None
            return
        chance = (customers - DISCOUNT[1] * above + samples[k].fresh) / (STRENGTH[1] + samples[k].customers)
        yield tables, above, chance


class Restaurants:
    """All restaurants: counts of pairs as a table, sizes as one number for each restaurant and sample."""

    def __init__(self, counts: DataFrame):
        self.counts, self.samples = counts, []
        for _ in range(BURN_IN + SAMPLES + 1):
            tables, above = self._sizes()
            self.samples.append(Sample(STRENGTH[0] + DISCOUNT[0] * tables, (STRENGTH[1] + DISCOUNT[1] * above) / (self.known + 1), int(tables.sum())))

    def _sizes(self) -> tuple[np.ndarray, int]:
        """Draw the next sample: tables in each restaurant, and those of the parent."""
        samples = self.samples

        def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((2, RESTAURANTS + 1), np.int64)  # the last place is the parent's
            for batch in batches:
                for k in range(len(batch)):
                    counts = _read(batch, k, "<i8")
                    *_, (tables, above, _) = seatings(counts, samples)
                    for own, values in zip(sums, (tables, counts.n), strict=True):
                        np.add.at(own, counts.context, values)
                    sums[:, -1] += above.sum(), len(counts.word)
            at = np.flatnonzero(sums[0])
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums[0, at]), pa.array(sums[1, at])], names=["at", "tables", "n"])

        found = self.counts.mapInArrow(total, "at long, tables long, n long").groupBy("at").agg(F.sum("tables").alias("tables"), F.sum("n").alias("n")).toArrow()
        sums = np.zeros((2, RESTAURANTS + 1), np.int64)
        sums[:, found["at"].to_numpy()] = found["tables"].to_numpy(), found["n"].to_numpy()
        self.customers, self.known, self.train = sums[1, :-1], int(sums[1, -1]), int(sums[1, :-1].sum())
        return sums[0, :-1], int(sums[0, -1])


class _Predictions:
    """Probabilities of the words in one range."""

    def __init__(self, counts: Pairs | None, samples: list[Sample], customers: np.ndarray):
        self.samples, self.customers = samples[BURN_IN + 1 :], customers
        self.word, self.key, self.own = np.zeros(1, np.uint64), np.zeros(1, np.uint64), np.zeros(1)
        self.uses, self.above = np.zeros(1, np.int64), [np.zeros(1)] * SAMPLES
        if counts is not None:
            drawn = list(islice(seatings(counts, samples), BURN_IN + 1, None))
            self.word, self.above = counts.word, [chance for _, _, chance in drawn]
            self.key = np.repeat(np.arange(len(counts.word), dtype=np.uint64) << np.uint64(16), counts.pairs) | counts.context
            self.own = counts.n - DISCOUNT[0] / SAMPLES * sum(tables for tables, _, _ in drawn)
            self.uses = np.add.reduceat(counts.n, np.append(0, np.cumsum(counts.pairs[:-1], dtype=np.int64)))

    def of(self, cell: Pairs) -> tuple[np.ndarray, np.ndarray]:
        """(how often each word comes at all, log10 of the mean probability), for each pair."""
        at = np.minimum(np.searchsorted(self.word, cell.word), len(self.word) - 1)
        uses = np.where(self.word[at] == cell.word, self.uses[at], 0)
        index = np.repeat(np.arange(len(at)), cell.pairs)
        key = at.astype(np.uint64)[index] << np.uint64(16) | cell.context
        place = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        chance = np.where((uses[index] > 0) & (self.key[place] == key), self.own[place], 0.0)
        for sample, above in zip(self.samples, self.above, strict=True):
            word = np.where(uses > 0, above[at], sample.fresh / (STRENGTH[1] + sample.customers))
            chance += sample.opening[cell.context] * word[index] / SAMPLES
        return uses[index], np.log10(chance / (STRENGTH[0] + self.customers[cell.context]))


def _shared_out(cells: DataFrame, model: Restaurants, ranges: int) -> DataFrame:
    """Cells and counts together; a range that frequent words make large is dealt over several shares.

    Each share has the range's counts and some of the blocks. Large ranges hold twice the mean
    and a 10,000th of all words, so there are at most 10,000.
    """
    usual = model.train / ranges
    large = model.counts.where(F.col("uses") > max(2 * usual, model.train / 10_000))
    large = F.broadcast(large.select("range", F.ceil(F.col("uses") / F.lit(max(usual, 1.0))).cast("int").alias("shares")))
    shares = F.coalesce("shares", F.lit(1))
    cells = cells.join(large, "range", "left").withColumn("share", F.pmod(F.xxhash64("block"), shares).cast("int"))
    counts = model.counts.join(large, "range", "left").withColumn("share", F.explode(F.sequence(F.lit(0), shares - 1)))
    return cells.unionByName(counts).drop("shares", "uses")


def score_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs`` (doc_id, text).

    Texts whose CRC-32 of the doc_id, as text, is divisible by 10 are held out; the model learns
    from all others. Words are compared with A-Z lower-cased, and each text has an end that
    counts as a word. ``score`` is the log10 probability of the whole text, ``base_score`` that of
    word frequencies with 0.1 added. A null text is empty, a null doc_id counts as empty text
    and is held out; repeated rows stay.
    """
    ship_package(docs.sparkSession)
    with small_batches(docs.sparkSession):  # counts and pairs are rows of up to many megabytes
        return stored(_scores(docs), "text-scores")


def _scores(docs: DataFrame) -> DataFrame:
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ranges = 8 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES
    model = Restaurants(stored(_pair_counts(docs.where(~held_out), ranges), "restaurants"))
    samples, customers, train = model.samples, model.customers, model.train
    floor = np.log10(train + 0.1 * (model.known + 1))
    schema = "block long, range long, places binary, unknown binary, base binary, score binary"
    names = [x.split()[0] for x in schema.split(", ")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, None
        for batch in batches:
            rows = []
            for k, (part, block) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)):
                if part < 0:
                    rows.append((block, part, *(batch.column(c)[k].as_py() for c in (2, 3, 5)), None))
                    continue
                if block < 0 or part != last:
                    last, known = part, _Predictions(_read(batch, k, "<i8") if block < 0 else None, samples, customers)
                if block < 0:
                    continue
                cell = _read(batch, k)
                uses, chance = known.of(cell)
                places = np.frombuffer(batch.column(6)[k].as_buffer(), "<u2")
                here = np.flatnonzero(np.bincount(places))
                sums = [np.bincount(places, np.repeat(x, cell.n))[here] for x in (uses == 0, np.log10(uses + 0.1) - floor, chance)]
                rows.append((block, part, here.astype("<u2").tobytes(), sums[0].astype("<u4").tobytes(), sums[1].tobytes(), sums[2].astype("<f4").tobytes()))
            columns = zip(*rows, strict=True) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64() if c < 2 else pa.binary()) for c, x in enumerate(columns)], names=names)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def texts() -> pa.RecordBatch:
            columns = [ids, pa.array(tokens), pa.array(tokens - sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2])]
            return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

        ids = tokens = sums = None
        for batch in batches:
            for k, part in enumerate(batch.column(1).to_pylist()):
                first, second, third, fourth = (batch.column(c)[k].as_buffer() for c in range(2, 6))
                if part < 0:  # a block begins with its doc_ids
                    if ids is not None:
                        yield texts()
                    ids = pa.array(np.frombuffer(first, np.int64), mask=~np.frombuffer(second, bool))
                    tokens, sums = np.frombuffer(third, np.int64), np.zeros((3, len(ids)))
                    continue
                places = np.frombuffer(first, "<u2")
                for own, values, kind in zip(sums, (second, third, fourth), ("<u4", "<f8", "<f4"), strict=True):
                    own[places] += np.frombuffer(values, kind)
        if ids is not None:
            yield texts()

    cells = _shared_out(_cells(docs, ranges, places=True), model, ranges).repartition(ranges, "range", "share").sortWithinPartitions("range", "share", "block")
    summed = cells.mapInArrow(score, schema).repartition("block").sortWithinPartitions("block", "range")
    summed = summed.mapInArrow(add, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return summed.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(train).cast("long").alias("train_tokens"), "base_score", "score")


def perplexity(scores: DataFrame) -> DataFrame:
    """(held_out, perplexity, base_perplexity) over all tokens of each part."""
    tokens = F.sum("n_tokens")
    return scores.groupBy("held_out").agg(F.pow(10.0, -F.sum("score") / tokens).alias("perplexity"), F.pow(10.0, -F.sum("base_score") / tokens).alias("base_perplexity"))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of all ``documents``."""
    return score_texts(spark.read.parquet(table_path(tables, "documents")))
