"""The line model's marginals against all ways to mark a chain, and its accuracy on held-out documents."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tickspark.llm import line_quality
from tickspark.llm.words import split
from tickspark.sources.tables import table_path


def test_marginals_equal_the_sum_over_all_marks():
    rng = np.random.default_rng(2)
    lengths = [1, 5, 0, 3, 8]
    first = np.cumsum([0, *lengths])
    good, change = rng.normal(size=first[-1]) * 2, rng.normal(size=(2, 2))
    single, pairs = line_quality.marginals(good, change, first)
    for a, b in itertools.pairwise(first):
        expected, together = np.zeros((b - a, 2)), np.zeros((b - a, 2, 2))
        for marks in itertools.product((0, 1), repeat=b - a):
            chance = np.exp(sum(good[a + k] for k, x in enumerate(marks) if x) + sum(change[x] for x in itertools.pairwise(marks)))
            for k, x in enumerate(marks):
                expected[k, x] += chance
                if k:
                    together[k, marks[k - 1], x] += chance
        if b > a:
            assert np.allclose(single[a:b], expected / expected.sum(axis=1, keepdims=True))
            assert np.allclose(pairs[a + 1 : b], together[1:] / together[1:].sum(axis=(1, 2), keepdims=True))


def test_lines_are_described():
    texts = ["One two two\n\n  \nÉÉ | #9\nOne two two", "", "One two two", "\n"]
    lines = line_quality.describe(split(pa.array(texts, pa.large_string())))
    assert lines.first.tolist() == [0, 3, 3, 4, 4] and lines.size.tolist() == [12, 8, 11, 11]
    values = dict(zip(line_quality.FEATURES, lines.features.T.tolist(), strict=True))
    assert values["repeated_line"] == [0, 0, 1, 0]
    assert np.allclose(np.square(values["same_as_last_word"]), [1 / 3, 0, 1 / 3, 1 / 3])
    assert np.allclose(np.square(values["symbols"]), [0, 1 / 8, 0, 0])


def test_held_out_accuracy(spark, sf001):
    scored = line_quality.document_line_quality(spark, sf001)
    labels = spark.read.parquet(table_path(sf001, "labels"))
    rows = scored.join(labels, "doc_id").where("held_out").select("quality", "predicted").collect()
    good, bad = [x.predicted for x in rows if x.quality == 1], [x.predicted for x in rows if x.quality == 0]
    assert np.mean(good) > 0.97 and np.mean(bad) < 0.15


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (2, ""), (3, "word " * 50_000), (4, "a\n" * 30_000)], "doc_id long, text string").withColumn("score", F.lit("x"))
    none = line_quality.fit_documents(docs.withColumn("label", F.lit(None).cast("int")))
    rows = line_quality.score_documents(docs, none).collect()
    assert sorted(x.doc_id for x in rows) == [1, 1, 2, 3, 4] and all(abs(x.score - 0.5) < 1e-9 for x in rows)
    empty = line_quality.score_documents(docs.limit(0), none)
    assert empty.count() == 0
