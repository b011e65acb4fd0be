"""Document quality from its lines: a linear-chain conditional random field marks every line good or bad.

A line is judged by its own make-up, by that of the lines beside it and by their marks. A
document's quality is the share of its characters in good lines, each line counted by its
probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.llm.words import Words, blocks, span_hashes, split
from tickspark.session import ship_package
from tickspark.sources.tables import table_path

#: What a line is described by; each is also taken from the line before and the line after.
FEATURES = ["log_words", "word_length", "symbols", "bars", "digits", "capitals", "stops", "same_as_last_word", "repeated_words", "repeated_line"]
#: The model is fitted on at most this many labelled documents, none of more lines than this.
FIT_DOCUMENTS = 4000
FIT_LINES = 1000
#: Strength of the pull of all weights to 0, steps of fitting and their size.
PULL = 1e-3
STEPS = 150
STEP_SIZE = 0.15

_CLASSES = {"symbols": b"#*$%&<>", "bars": b"|", "digits": b"0123456789", "capitals": bytes(range(65, 91)), "stops": b".!?"}


@dataclass
class Lines:
    """The lines with a word of a block of texts, in order."""

    features: np.ndarray  #: one row for each line
    size: np.ndarray  #: characters
    first: np.ndarray  #: index of each text's first line; one more for the end


def describe(words: Words) -> Lines:
    """The lines of texts that have been split into words."""
    data, text_count = words.data, len(words.bounds) - 1
    begins = np.unique(np.concatenate([words.bounds[:-1], np.flatnonzero(data == 10) + 1]))
    begins = begins[begins < len(data)]
    line = np.searchsorted(begins, words.start, "right") - 1
    used, line, count = np.unique(line, return_inverse=True, return_counts=True)
    if not len(used):
        return Lines(np.zeros((0, len(FEATURES))), np.zeros(0), np.zeros(text_count + 1, np.int64))
    begin, end = begins[used], np.append(begins, len(data))[used + 1]
    text = np.searchsorted(words.bounds, begin, "right") - 1

    def counted(inside: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(inside, dtype=np.int64))
        return total[end] - total[begin]

    size = counted((data & 0xC0) != 0x80)  # the first bytes of characters
    hashes = span_hashes(data, words.start, words.end)
    follows = np.append(False, (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1]))
    order = np.lexsort((hashes, line))
    again = np.append(False, (hashes[order][1:] == hashes[order][:-1]) & (line[order][1:] == line[order][:-1]))[: len(order)]
    # A line's words, without the white space around them, say whether it has been there before.
    last = np.cumsum(count) - 1
    whole = span_hashes(data, words.start[last - count + 1], words.end[last])
    place = np.lexsort((np.arange(len(whole)), whole, text))
    repeated = np.zeros(len(whole), bool)
    repeated[place[1:]] = (whole[place][1:] == whole[place][:-1]) & (text[place][1:] == text[place][:-1])

    shares = {name: counted(np.isin(np.arange(256), list(chars))[data]) / size for name, chars in _CLASSES.items()}
    shares |= {"same_as_last_word": np.bincount(line[follows], minlength=len(count)) / count}
    shares |= {"repeated_words": np.bincount(line[order[again]], minlength=len(count)) / count}
    values = {name: np.sqrt(x) for name, x in shares.items()}
    values |= {"log_words": np.log1p(count), "word_length": np.log1p(size / count), "repeated_line": repeated}
    return Lines(np.stack([values[x] for x in FEATURES], axis=1).astype(float), size.astype(float), np.searchsorted(text, np.arange(text_count + 1)))


def with_neighbours(features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's features, those of the lines before and after in its text (0 where there is none), and a 1."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    starts, ends = first[:-1][np.diff(first) > 0], first[1:][np.diff(first) > 0] - 1
    before[starts], after[ends] = 0, 0
    return np.concatenate([features, before, after, np.ones((len(features), 1))], axis=1)


def _products(steps: np.ndarray, place: np.ndarray) -> np.ndarray:
    """For each line the product of its text's matrices up to its own, scaled to a sum of 1; ``place`` counts from 0."""
    steps, reach = steps / steps.sum(axis=(1, 2), keepdims=True), 1
    while reach <= place.max(initial=0):
        far = np.flatnonzero(place >= reach)
        joined = np.einsum("nij,njk->nik", steps[far - reach], steps[far])
        steps = steps.copy()
        steps[far] = joined / joined.sum(axis=(1, 2), keepdims=True)
        reach *= 2
    return steps


def marginals(good: np.ndarray, change: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probabilities of (bad, good), and of the pairs with the line before it.

    ``good`` is the score of a line as a good one, against 0 as a bad one; ``change`` scores the
    pairs of neighbouring marks. Both directions of the chain are running products, so a text of
    n lines takes log n steps. A text's first line has no pair: its row is 0.
    """
    lengths = np.diff(first)
    place = np.arange(len(good)) - np.repeat(first[:-1], lengths)
    left = np.repeat(lengths, lengths) - 1 - place
    own = np.stack([1 / (1 + np.exp(np.clip(good, -30, 30))), 1 / (1 + np.exp(np.clip(-good, -30, 30)))], axis=1)
    pair = np.exp(change)[None] * own[:, None, :]
    begins = place == 0
    start = np.where(begins[:, None, None], np.repeat(own[:, None, :], 2, axis=1), pair)
    forward = _products(start, place)[:, 0]
    # Backwards: the matrices of all later lines of the text, in reverse, so each is turned over.
    later = np.repeat(np.eye(2)[None], len(good), axis=0)
    later[:-1][left[:-1] > 0] = pair[1:][left[:-1] > 0]
    backward = _products(later[::-1].transpose(0, 2, 1), left[::-1])[::-1].transpose(0, 2, 1).sum(axis=2)
    single = forward * backward
    pairs = np.zeros((len(good), 2, 2))
    pairs[1:] = forward[:-1, :, None] * pair[1:] * backward[1:, None, :]
    pairs[begins] = 0
    return single / single.sum(axis=1, keepdims=True), pairs / np.maximum(pairs.sum(axis=(1, 2), keepdims=True), 1e-300)


@dataclass
class LineModel:
    """Weights of a line's features as a good one, scores of neighbouring marks, and the share of good documents."""

    weights: np.ndarray
    change: np.ndarray
    share: float

    def scores(self, lines: Lines) -> np.ndarray:
        """The quality of each text; one without words has the share of good documents."""
        single, _ = marginals(with_neighbours(lines.features, lines.first) @ self.weights, self.change, lines.first)
        total = np.append(0, np.cumsum(lines.size))[lines.first]
        good = np.append(0, np.cumsum(lines.size * single[:, 1]))[lines.first]
        size = np.diff(total)
        return np.clip(np.where(size > 0, np.diff(good) / np.maximum(size, 1), self.share), 0, 1)


def fit(features: np.ndarray, first: np.ndarray, labels: np.ndarray) -> LineModel:
    """The model under which the marks of all lines, each marked as its document, are most likely.

    Every document counts the same, whatever its number of lines. Without any document the model
    knows nothing and gives one half.
    """
    inputs = with_neighbours(features, first)
    weights, change = np.zeros(inputs.shape[1]), np.zeros((2, 2))
    if not len(labels):
        return LineModel(weights, change, 0.5)
    lengths = np.diff(first)
    mark = np.repeat(labels, lengths)
    weight = np.repeat(1 / np.maximum(lengths, 1), lengths) / len(labels)
    mean, spread = inputs.mean(axis=0), inputs.std(axis=0)
    mean[-1], spread[spread == 0] = 0, 1
    scaled = (inputs - mean) / spread
    pairs_seen = np.zeros((len(mark), 2, 2))
    pairs_seen[np.arange(len(mark)), mark, mark] = 1
    pairs_seen[first[:-1][lengths > 0]] = 0
    speed = [np.zeros_like(weights), np.zeros_like(change)]
    power = [np.zeros_like(weights), np.zeros_like(change)]
    for step in range(1, STEPS + 1):
        single, pairs = marginals(scaled @ weights, change, first)
        slopes = [
            scaled.T @ (weight * (mark - single[:, 1])) - PULL * weights,
            ((pairs_seen - pairs) * weight[:, None, None]).sum(axis=0) - PULL * change,
        ]
        for k, (value, slope) in enumerate(zip((weights, change), slopes, strict=True)):
            speed[k] = 0.9 * speed[k] + 0.1 * slope
            power[k] = 0.99 * power[k] + 0.01 * slope**2
            value += STEP_SIZE * speed[k] / (1 - 0.9**step) / (np.sqrt(power[k] / (1 - 0.99**step)) + 1e-8)
    weights = weights / spread
    weights[-1] -= (mean * weights)[:-1].sum()
    return LineModel(weights, change, float(labels.mean()))


def fit_documents(docs: DataFrame, documents: int = FIT_DOCUMENTS, lines: int = FIT_LINES) -> LineModel:
    """Fit on labelled ``docs`` (doc_id, text, label), of which at most ``documents`` are taken, by a hash of their id.

    Their lines' features, at most ``lines`` rows a document, come to the driver; longer documents
    and rows without a label are left out of the fit.
    """
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in blocks(batch.column(1)):
                found = describe(split(texts))
                rows = [found.features[a:b].astype(np.float32).ravel() if b - a <= lines else None for a, b in zip(found.first[:-1], found.first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(rows, pa.list_(pa.float32()))], names=["label", "features"])

    known = docs.where("label is not null").select("doc_id", "text", F.col("label").cast("int").alias("label"))
    sample = known.orderBy(F.xxhash64("doc_id"), "label").limit(documents).select("label", "text")
    found = sample.mapInArrow(scan, "label int, features array<float>").where("size(features) > 0").toArrow()
    rows = [x.as_py() for x in found["features"]]
    first = np.cumsum([0, *(len(x) // len(FEATURES) for x in rows)])
    features = np.array([x for row in rows for x in row], float).reshape(-1, len(FEATURES))
    return fit(features, first, found["label"].to_numpy().astype(np.int64))


def score_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text): the share of good text, from 0 to 1.

    Whole texts are scored; lines without words do not count. A null text is empty, and a text
    without words has the share of good documents in the fit. Repeated rows stay; other columns
    are ignored.
    """
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in blocks(batch.column(1)):
                scores = model.scores(describe(split(texts)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(scores)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(scan, "doc_id long, score double")


def document_line_quality(spark: SparkSession, tables: str, least: float = 0.3) -> DataFrame:
    """Quality of all ``documents``, learnt from labels of four fifths of them; the rest is held out."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables, "labels")).select("doc_id", F.col("quality").alias("label"))
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    # The labels' ids are cut down to the sample before texts are read.
    known = labels.where(~held_out & F.col("label").isNotNull()).orderBy(F.xxhash64("doc_id"), "label").limit(FIT_DOCUMENTS)
    model = fit_documents(docs.join(known, "doc_id"))
    return score_documents(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))
