"""Text scores: counts against a plain loop, probabilities that sum to one, and frequent words."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from tickspark.llm import restaurants
from tickspark.llm.words import span_hashes

SCHEMA = "doc_id long, text string"


def _hash(word: str) -> np.uint64:
    data = np.frombuffer(word.encode(), np.uint8)
    return span_hashes(data, np.array([0]), np.array([len(data)]))[0]


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(4)
    words = [f"w{k}" for k in range(30)]
    return [" ".join("the" if rng.random() < 0.5 else rng.choice(words) for _ in range(rng.randrange(40))) for _ in range(60)] + ["", "The the THE"]


@pytest.fixture(scope="module")
def counts(spark, texts):
    table = restaurants._pair_counts(spark.createDataFrame(list(enumerate(texts)), SCHEMA).repartition(5), 1).persist()
    row = table.first()
    kinds = ("<u8", "<u4", "<u2", "<i8")
    return table, restaurants.Pairs(*(np.frombuffer(row[x], t) for x, t in zip(("word", "pairs", "context", "n"), kinds, strict=True)))


def test_counts_equal_a_plain_loop(texts, counts):
    expected = Counter()
    for text in texts:
        hashes = [restaurants._END, *map(_hash, text.lower().split()), restaurants._END]
        expected.update((int(b), int(a) >> 48) for a, b in zip(hashes, hashes[1:], strict=False))
    found = counts[1]
    words = np.repeat(found.word, found.pairs)
    assert dict(zip(zip(words.tolist(), found.context.tolist(), strict=True), found.n.tolist(), strict=True)) == expected


def test_probabilities_sum_to_one(counts):
    table, pairs = counts
    model = restaurants.Restaurants(table)
    known = restaurants._Predictions(pairs, model.samples, model.customers)
    words = np.sort(np.append(pairs.word, _hash("never-seen")))
    for word in ("the", "w3", "never-seen"):
        context = np.full(len(words), int(_hash(word)) >> 48, np.uint16)
        uses, chance = known.of(restaurants.Pairs(words, np.ones(len(words), np.int64), context, np.ones(len(words), np.int64)))
        assert math.isclose((10.0**chance).sum(), 1.0, rel_tol=1e-9)
        assert (uses == 0).sum() == 1


def test_shares_of_a_large_range_change_no_score(spark, texts, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA).repartition(5).cache()

    def scores():
        return {x["doc_id"]: (x["n_tokens"], x["n_known"], round(x["base_score"], 6), round(x["score"], 3)) for x in restaurants.score_texts(docs).collect()}

    shared = scores()
    monkeypatch.setattr(restaurants, "_shared_out", lambda cells, model, ranges: cells.unionByName(model.counts).selectExpr("*", "0 share").drop("uses"))
    assert shared == scores()
    assert len(shared) == len(texts)


def test_large_rows_reach_python_in_small_batches(spark, texts, monkeypatch):
    setting, limits = "spark.sql.execution.arrow.maxBytesPerBatch", {}
    before, stored = spark.conf.get(setting), restaurants.stored

    def watched(df, job):
        limits[job] = spark.conf.get(setting)
        return stored(df, job)

    monkeypatch.setattr(restaurants, "stored", watched)
    scores = restaurants.score_texts(spark.createDataFrame(list(enumerate(texts)), SCHEMA))
    assert limits == {"restaurants": "4m", "text-scores": "4m"}
    assert spark.conf.get(setting) == before
    assert scores.count() == len(texts)
