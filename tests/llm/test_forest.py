"""Nearest neighbours against a comparison with all rows, over the given tables and groups of vectors."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickspark.llm import forest
from tickspark.sources.tables import table_path


def recall_of(found, vectors, queries, k):
    """Share of each query's true ``k`` nearest that was found; a tie with the last of them counts."""
    data = np.array(list(vectors.values()), float)
    shares = []
    for query in queries:
        scores = data @ np.array(vectors[query], float)
        least = np.sort(np.delete(scores, list(vectors).index(query)))[::-1][:k][-1]
        shares.append(sum(score >= least - 1e-9 for score in found.get(query, [])) / min(k, len(vectors) - 1))
    return np.mean(shares)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_recall_on_given_tables(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    found = {}
    for row in forest.similar_embeddings(spark, tables).collect():
        found.setdefault(row.query_id, []).append(row.score)
    good = spark.read.parquet(table_path(tables, "embeddings")).where(forest.usable(F.col("embedding")))
    vectors = {r.vec_id: r.embedding for r in good.collect() if r.vec_id is not None}
    assert recall_of(found, vectors, [x for x in vectors if x % 20 == 0], 20) >= 0.9


def test_grouped_vectors_take_few_leaves():
    rng = np.random.default_rng(1)
    grouped = (rng.normal(size=(64, 1, 16)) * 5 + rng.normal(size=(64, 128, 16)) * 0.1).reshape(-1, 16).astype(np.float32)
    even = rng.normal(size=(8192, 16)).astype(np.float32)
    opened = []
    for vectors in (grouped, even):
        level = np.column_stack([vectors, np.sqrt(np.maximum((vectors**2).sum(1).max() - (vectors**2).sum(1), 0))]).astype(np.float32)
        opened.append(forest.leaves_to_open(forest.Forest(level, 5), level, 10))
    assert opened[0] < opened[1] <= 64
