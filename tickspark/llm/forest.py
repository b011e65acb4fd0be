"""Nearest neighbours by inner product, searched in a forest of random-projection trees."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickspark.llm.storage import stored
from tickspark.session import ship_package
from tickspark.sources.tables import table_path

#: Trees, and vectors of a leaf.
TREES, LEAF = 2, 256
#: Share of the nearest vectors that searches are meant to find, and the searches that are tried beforehand to see how many leaves this takes.
RECALL, TRIALS = 0.95, 150
#: Part of those leaves that a first look opens, to learn which scores can still be among the best.
FIRST = 0.2
#: Vectors that the trees' planes are fitted to at most; every vector is put in a leaf of each tree.
SAMPLE = 100_000
#: Levels of a branch, whose leaves are compared in one place; its vectors and searches in one place at most.
LEVELS, CHUNK, SEARCHES = 4, 8192, 100_000
#: Searches whose scores are held at once.
BLOCK = 512


class Forest:
    """Binary trees of equal depth; node k has the children 2k + 1 and 2k + 2."""

    def __init__(self, sample: np.ndarray, depth: int, trees: int = TREES, seed: int = 7):
        random = np.random.default_rng(seed)
        inner = 2**depth - 1
        self.depth, self.trees = depth, trees
        self.planes = np.zeros((trees, inner, sample.shape[1]), np.float32)
        self.cuts = np.zeros((trees, inner), np.float32)
        for tree in range(trees):
            members = {0: np.arange(len(sample))}
            for node in range(inner):
                own = members.pop(node)
                one, other = sample[random.choice(own, 2)] if len(own) > 1 else random.normal(size=(2, sample.shape[1]))
                plane = one - other if (one != other).any() else random.normal(size=sample.shape[1])
                self.planes[tree, node] = plane / np.linalg.norm(plane)
                sides = sample[own] @ self.planes[tree, node]
                self.cuts[tree, node] = np.median(sides) if len(own) else 0
                right = sides > self.cuts[tree, node]
                members[2 * node + 1], members[2 * node + 2] = own[~right], own[right]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, trees across."""
        found = np.zeros((len(vectors), self.trees), np.int64)
        for tree in range(self.trees):
            node = found[:, tree]
            for _ in range(self.depth):
                node[:] = 2 * node + 1 + (np.einsum("ij,ij->i", vectors, self.planes[tree, node]) > self.cuts[tree, node])
        return found

    def search(self, vector: np.ndarray, opened: int) -> list[tuple[int, int]]:
        """The (tree, leaf) pairs to look in, best first.

        One queue holds the open branches of all trees. A branch ranks by how far the vector
        is from it: the sum of the squared distances to the planes that lie between.
        """
        margins = self.planes @ vector - self.cuts
        queue = [(0.0, tree, 0) for tree in range(self.trees)]
        found: list[tuple[int, int]] = []
        inner = self.cuts.shape[1]
        while queue and len(found) < opened:
            rank, tree, node = heapq.heappop(queue)
            while node < inner:
                margin = float(margins[tree, node])
                left, right = 2 * node + 1, 2 * node + 2
                near, far = (right, left) if margin > 0 else (left, right)
                heapq.heappush(queue, (rank + margin * margin, tree, far))
                node = near
            found.append((tree, node))
        return found


def leaves_to_open(forest: Forest, vectors: np.ndarray, k: int, recall: float = RECALL, trials: int = TRIALS) -> int:
    """How many leaves a search must open to find the share ``recall`` of its ``k`` nearest, tried on ``vectors``.

    The trials compare some of the vectors with all of them, so the answer follows how well planes
    separate these data: few leaves where vectors form groups, most where they spread evenly.
    """
    inner, every = forest.cuts.shape[1], forest.trees * (forest.cuts.shape[1] + 1)
    leaves = forest.leaves(vectors) - inner
    when = []
    for own in np.random.default_rng(5).choice(len(vectors), min(trials, len(vectors)), replace=False).tolist():
        vector = np.append(vectors[own, :-1], 0).astype(np.float32)
        scores = vectors @ vector
        scores[own] = -np.inf
        best = np.argpartition(-scores, min(k, len(scores) - 1))[:k]
        best = best[scores[best] > -np.inf]
        place = np.zeros((forest.trees, inner + 1), np.int64)
        for n, (tree, node) in enumerate(forest.search(vector, every)):
            place[tree, node - inner] = n + 1
        when.append(place[np.arange(forest.trees), leaves[best]].min(axis=1))
    opened = np.sort(np.concatenate(when))
    return int(opened[math.ceil(recall * len(opened)) - 1]) if len(opened) else every


def usable(vector: Column) -> Column:
    """Vectors without null or non-finite parts that are not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _best(rows: np.ndarray, leaves: np.ndarray, vectors: np.ndarray, opened: list[np.ndarray], k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(vector, row, score) of the ``k`` best ``rows`` for each of ``vectors`` in the leaves it opens, ties included.

    Rows that score less than the vector's ``floor`` are left out.

    Products of whole leaves choose the rows; their scores are then summed one by one, so that
    a pair has the same score wherever it is found.
    """
    scores = np.full((len(vectors), len(rows)), -np.inf)
    which = np.repeat(np.arange(len(vectors)), [len(x) for x in opened])
    wanted = np.concatenate(opened)
    for leaf in np.unique(leaves):
        asking, own = which[wanted == leaf], np.flatnonzero(leaves == leaf)
        scores[np.ix_(asking, own)] = vectors[asking] @ rows[own].T
    least = np.maximum(floor, np.partition(scores, -k, axis=1)[:, -k] if len(rows) > k else -np.inf)
    room = 1e-12 * np.linalg.norm(vectors, axis=1) * np.linalg.norm(rows, axis=1).max()
    vector, row = np.nonzero((scores >= (least - room)[:, None]) & (scores > -np.inf))
    return vector, row, (rows[row] * vectors[vector]).sum(1)


def nearest(vectors: DataFrame, queries: Column, k: int = 20, recall: float = RECALL) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products found for each query.

    ``vectors`` has (vec_id, embedding), all of one dimension; ``queries`` picks those to search
    for. Scores are computed in double precision from the vectors as given, ties go to the
    smaller vec_id, and a query does not find itself. Unusable vectors (null, zero, or with a
    null or non-finite part) take no part. Equal vectors are indexed once with as many of their
    smallest ids as a result can hold. Vectors get one more part that makes them equally long,
    so that the largest inner product is the smallest distance, which the trees' planes follow.

    Each search is sent out twice. First it opens the nearest few of its leaves; the score of the
    last of the ``k`` best found there goes with it when it opens all of them. So what comes back
    follows the number of searches, though comparisons grow with searches times opened leaves.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    kind = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    good = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(kind).alias("embedding")).where("vec_id is not null")
    good = good.where(usable(F.col("embedding")))
    copies = Window.partitionBy("same").orderBy("vec_id")
    first = good.withColumn("same", F.xxhash64("embedding")).withColumn("nth", F.row_number().over(copies)).where(F.col("nth") <= k + 1)
    distinct = stored(first.groupBy("same").agg(F.min_by("embedding", "vec_id").alias("embedding"), F.array_sort(F.collect_set("vec_id")).alias("ids")), "forest")
    total, longest = distinct.agg(F.count("*"), F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not total:
        return spark.createDataFrame([], schema)
    sample = _matrix(distinct.orderBy(F.xxhash64("same")).limit(SAMPLE).select("embedding").toArrow().column(0).combine_chunks())

    def level(rows: np.ndarray) -> np.ndarray:
        more = np.sqrt(np.maximum(longest - (rows * rows).sum(1), 0))
        return np.column_stack([rows, more]).astype(np.float32)

    depth = max(0, math.ceil(math.log2(min(total / LEAF, len(sample) / 8))))
    trees = Forest(level(sample), depth)
    wanted = leaves_to_open(trees, level(sample), k, recall)
    forest = spark.sparkContext.broadcast(trees)
    levels = min(depth, LEVELS)
    chunks = math.ceil(total / 2 ** (depth - levels) / CHUNK)
    asked = good.where(queries).dropDuplicates(["vec_id"])
    parts = math.ceil(max(1, asked.count()) / SEARCHES)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = forest.value.leaves(level(_matrix(batch.column(1)))) - (2**depth - 1)
            chunk = pa.array(batch.column(0).to_numpy() % chunks, pa.int32())
            for tree in range(leaves.shape[1]):
                for part in range(parts):
                    same = [pa.array(np.full(len(batch), x), pa.int32()) for x in (tree, part)]
                    yield pa.RecordBatch.from_arrays(
                        [*same, pa.array(leaves[:, tree] >> levels), chunk, pa.array(leaves[:, tree]), batch.column(2), batch.column(1)],
                        names=["tree", "part", "branch", "chunk", "leaf", "ids", "embedding"],
                    )

    def look(leaves_opened: int):
        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = _matrix(batch.column(1))
                for start in range(0, len(rows), 64):
                    at = []
                    for n, vector in enumerate(rows[start : start + 64], start):
                        branches: dict[tuple[int, int], list[int]] = {}
                        for tree, node in forest.value.search(np.append(vector, 0).astype(np.float32), leaves_opened):
                            leaf = node - (2**depth - 1)
                            branches.setdefault((tree, leaf >> levels), []).append(leaf)
                        at += [(n, tree, branch, chunk, own) for (tree, branch), own in branches.items() for chunk in range(chunks)]
                    which, tree, branch, chunk, leaves = zip(*at, strict=True)
                    which = pa.array(which, pa.int64())
                    part = pa.array(batch.column(0).take(which).to_numpy() // 7 % parts, pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(tree, pa.int32()), part, pa.array(branch, pa.int64()), pa.array(chunk, pa.int32()), pa.array(leaves, pa.list_(pa.int64())), *(x.take(which) for x in batch.columns)],
                        names=["tree", "part", "branch", "chunk", "leaves", "query_id", "query", "floor"],
                    )

        return send

    def found_in(asked: pa.Table, held: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """The searches' ids, and which search found which row with what score, some searches at a time."""
        if len(asked) and len(held):
            rows, leaves = _matrix(held.column("embedding").combine_chunks()), held.column("leaf").to_numpy()
            for start in range(0, len(asked), BLOCK):
                own = asked.slice(start, BLOCK)
                opened = [np.array(x) for x in own.column("leaves").to_pylist()]
                yield own.column("query_id").to_numpy(), *_best(rows, leaves, _matrix(own.column("query").combine_chunks()), opened, k + 1, own.column("floor").to_numpy())

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        ids = held.column("ids").combine_chunks()
        first, every = np.append(0, np.cumsum(ids.value_lengths().to_numpy())), ids.flatten().to_numpy()
        for queries, vector, row, score in found_in(asked, held):
            copies = first[row + 1] - first[row]
            place = np.arange(copies.sum()) + np.repeat(first[row] - np.cumsum(copies) + copies, copies)
            found.append((np.repeat(queries[vector], copies), every[place], np.repeat(score, copies)))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    def best_scores(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = [(int(queries[n]), score[vector == n].tolist()) for queries, vector, _, score in found_in(asked, held) for n in np.unique(vector)]
        return pa.table({"query_id": pa.array([x for x, _ in found], pa.int64()), "scores": pa.array([x for _, x in found], pa.list_(pa.float64()))})

    keys = ["tree", "part", "branch", "chunk"]
    places = "tree int, part int, branch long, chunk int"
    held = distinct.select(F.abs(F.col("same") % 1_000_003), "embedding", "ids").mapInArrow(index, f"{places}, leaf long, ids array<long>, embedding {kind}")

    def search(asked: DataFrame, leaves_opened: int, function, schema: str) -> DataFrame:
        sent = asked.mapInArrow(look(leaves_opened), f"{places}, leaves array<long>, query_id long, query {kind}, floor double")
        return sent.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(function, schema)

    # Equal scores count once, so the floor is never too high.
    seen = search(asked.select("vec_id", "embedding", F.lit(float("-inf"))), max(TREES, math.ceil(FIRST * wanted)), best_scores, "query_id long, scores array<double>")
    scores = F.sort_array(F.array_distinct(F.flatten(F.collect_list("scores"))), asc=False)
    floors = seen.groupBy("query_id").agg(F.get(scores, F.lit(k)).alias("floor"))
    known = asked.join(floors, F.col("vec_id") == F.col("query_id"), "left").select("vec_id", "embedding", F.coalesce("floor", F.lit(float("-inf"))))
    results = search(known, wanted, compare, "query_id long, vec_id long, score double")
    # A pair found in several trees has one score, so its repeats stand next to each other.
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = results.where("query_id != vec_id").withColumn("rank", F.dense_rank().over(nearest_first)).where(F.col("rank") <= k)
    return ranked.dropDuplicates(["query_id", "rank"]).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` to each whose vec_id is divisible by 20."""
    return nearest(spark.read.parquet(table_path(tables, "embeddings")), F.col("vec_id") % 20 == 0)
