"""Training-data operators on small built rows: odd input for all, and results worked out apart."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickspark.llm import forest, jaccard, licenses, mixing, packing, quality, reputation, restaurants, secret_scan, sharding

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key int, row int, size int, names int"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
OPERATORS = {
    "licenses": lambda docs: licenses.scan_licenses(docs, licenses.known_licenses(docs.sparkSession)),
    "packing": lambda docs: packing.pack_documents(docs, VOCABULARY).where("piece = 0"),
    "secrets": lambda docs: secret_scan.scan_secrets(docs, "source", "source"),
    "quality": quality.quality_verdicts,
    "mixing": mixing.training_positions,
    "jaccard": jaccard.jaccard_components,
    "sharding": sharding.shard_documents,
    "scores": restaurants.score_texts,
}


def odd_rows(spark):
    rng = random.Random(3)
    words = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(1, 60))) for _ in range(20)]
    texts = [*words, words[0], words[0].upper(), None, "", " \n\t", "é ß 日本", "long " * 30_000]
    rows = [(k, text, "en" if k % 3 else None, f"s{k % 4}" if k % 5 else None, None, 1, 2, 3, 4) for k, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], rows[0], (None,) * 9], SCHEMA)


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_has_a_result(spark, name):
    docs = odd_rows(spark)
    assert OPERATORS[name](docs).count() == docs.count()
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    base = [rng.choice("abcdefghijklmnopqrstuvwxyz") * 2 for _ in range(80)]
    texts = []
    for _ in range(40):
        words = list(base)
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(80)] = str(rng.random())
        texts.append(" ".join(words))
    sets = [{tuple(x.split()[k : k + 5]) for k in range(76)} for x in texts]
    group = list(range(40))
    for _ in range(40):
        for a in range(40):
            for b in range(40):
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {x["doc_id"]: x["component_id"] for x in jaccard.jaccard_components(docs).collect()}
    assert found == dict(enumerate(group))
    assert jaccard.keep_one(docs).count() == len(set(group))
    nameless = docs.unionByName(docs.select(F.lit(None).cast("long").alias("doc_id"), "text"))
    found = {x["doc_id"]: x["component_id"] for x in jaccard.jaccard_components(nameless).where("doc_id is not null").collect()}
    assert found == dict(enumerate(group))


def test_packing_is_gapless_and_encodes_like_the_tokenizer(spark):
    docs = odd_rows(spark).where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = packing.pack_documents(docs, VOCABULARY, with_ids=True).orderBy("sequence_id", "offset").collect()
    ends: dict[int, int] = {}
    ids: dict[int, list] = {}
    for x in rows:
        assert x["offset"] == ends.get(x["sequence_id"], 0)
        ends[x["sequence_id"]] = x["offset"] + x["length"]
        ids.setdefault(x["doc_id"], []).append((x["start"], x["ids"]))
    assert max(ends.values()) <= 2048 and len(ends) == -(-sum(ends.values()) // 2048)
    encode = Tokenizer.from_file(VOCABULARY).encode
    for x in docs.collect():
        assert sum((part for _, part in sorted(ids[x["doc_id"]])), []) == [*encode(x["text"] or "", add_special_tokens=False).ids, 0]


def test_live_secret_is_masked_and_widely_copied_one_stays(spark):
    # Credentials made up for the test.
    rows = [(k, "password=example12345", f"r{k}") for k in range(12)] + [(20, "my token: live0123456789 here", "r0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    texts = {x["doc_id"]: x["text"] for x in secret_scan.redact_secrets(docs, "source", "source").collect()}
    assert texts[0] == "password=example12345" and texts[20] == "my [secret] here"


def test_known_license_in_another_spelling(spark):
    known = licenses.known_licenses(spark)
    docs = known.select(F.col("license").alias("doc_id"), F.upper(F.regexp_replace("text", "icense", "icence")).alias("text"))
    assert all(x["whole_license"] for x in licenses.scan_licenses(docs, known).collect())


def test_mix_meets_targets(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.expr("repeat('w ', int(id % 7) + 1)").alias("text"), F.concat(F.lit("s"), F.col("id") % 3).alias("source"))
    for x in mixing.training_positions(docs).groupBy("target").agg(F.sum("taken").alias("taken"), F.max(F.col("taken") / F.col("size")).alias("times")).collect():
        assert abs(x["taken"] - x["target"]) <= 7 and x["times"] <= 3


def test_rules_and_reputation(spark):
    urls = ["http://A.Example.NET/en/x?q", "http://b.net/", "http://b.net", "x", None, "http://bad.org/a"]
    pages = spark.createDataFrame([*enumerate(urls), *[(100 + k, "http://bad.org/b") for k in range(40)], *[(200 + k, "http://good.org/b") for k in range(40)]], "page_id long, url string")
    outcomes = spark.range(100, 240).select(F.col("id").alias("page_id"), (F.col("id") < 200).alias("bad"))
    found = {x["page_id"]: (x["rule"], x["verdict"]) for x in reputation.judge_urls(pages, outcomes).collect()}
    assert [found[k] for k in range(6)] == [("example.net/en/", "allow"), ("net/", "block"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "block")]
    assert found[200] == (None, "allow")


def test_neighbours_of_odd_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(k, x.tolist()) for k, x in enumerate(rng.normal(size=(300, 8)))] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = forest.nearest(vectors, F.col("vec_id") % 20 == 0, k=5).collect()
    data = np.array([x for _, x in rows[:300]])
    want = {(q, int(n)) for q in range(0, 300, 20) for n in [k for k in np.argsort(-data @ data[q]) if k != q][:5]}
    assert len(found) == 75 and len(want & {(x["query_id"], x["vec_id"]) for x in found}) >= 0.9 * 75
    assert forest.nearest(vectors.limit(0), F.lit(True)).count() == 0


def test_word_order_counts_in_scores(spark):
    rng = random.Random(4)
    names = [f"{a}{b}" for a in "bcdfg" for b in "aeiou"]
    follower = dict(zip(names, names[1:] + names[:1], strict=True))

    def chain():
        words = [rng.choice(names)]
        while len(words) < 30:
            words.append(follower[words[-1]])
        return words

    texts = [chain() for _ in range(400)]
    docs = [(k, " ".join(x)) for k, x in enumerate(texts)] + [(1000 + k, " ".join(reversed(x))) for k, x in enumerate(texts) if zlib.crc32(str(1000 + k).encode()) % 10 == 0]
    scores = {x["doc_id"]: x["score"] for x in restaurants.score_texts(spark.createDataFrame(docs, "doc_id long, text string")).where("held_out").collect()}
    ordered, backward = ([x for k, x in scores.items() if (k >= 1000) == late] for late in (False, True))
    assert min(ordered) > max(backward) + 10
