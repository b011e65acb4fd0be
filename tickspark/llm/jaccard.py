"""Near-duplicate documents: an exact Jaccard join on word shingles.

Shingles are compared in one global order, rarest first. Two sets that are similar enough
share at least ``m`` members among the first ``n - ceil(t * n) + m`` of each, for any
``m``. Documents whose first members are costly (found in many texts) get a longer prefix
and so need more shared members before they are verified; what remains is verified with
whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickspark.llm.components import components
from tickspark.llm.storage import discard, row_key, shuffles_freed, stored
from tickspark.llm.words import blocks, shingle_sets
from tickspark.session import ship_package
from tickspark.sources.tables import table_path

#: Shingle counters: 2 ** COUNTER_BITS, the same number for any input.
COUNTER_BITS = 22
#: Shared members asked for, as parts of a hundred of the set's size: of cheap and of costly documents.
CHEAP, COSTLY = 8, 14
#: Holders of a shingle up to which all pairs are counted; more are linked by way of the smallest one.
FEW = 16
#: Shingles of a block of one family that is verified at once.
BLOCK_SHINGLES = 300_000
#: Prefix members are matched and texts fetched in so many rounds, so that a fraction of them is shuffled at once.
ROUNDS = 4
_PARTS = 64


def frequency_levels(docs: DataFrame, size: int) -> np.ndarray:
    """How frequent the shingles of each counter are: 0 for ordinary, else the logarithm of the excess.

    All shingles of all texts are counted in a table of fixed size. Only the order in which
    prefixes take shingles depends on it, never a result: a counter's noise is the square
    root of its mean, so what stands out are shingles of widely shared passages.
    """
    cells = (1 << COUNTER_BITS) // _PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.uint32)
        for batch in batches:
            for _, texts in blocks(batch.column(0)):
                cell = np.concatenate(shingle_sets(texts, size)) >> np.uint64(64 - COUNTER_BITS)
                counts += np.bincount(cell.astype(np.int64), minlength=len(counts)).astype(np.uint32)
        table = np.minimum(counts, 65535).astype(np.uint16).reshape(_PARTS, cells)
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(_PARTS), pa.int32()), "counts": [x.tobytes() for x in table]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.uint16).astype(np.uint64)
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array(sums, pa.int32()), "counts": pa.array([x.tobytes() for x in sums.values()], pa.binary())}
        )

    schema = "part int, counts binary"
    with shuffles_freed(docs.sparkSession):
        summed = docs.select("text").mapInArrow(count, schema).repartition(_PARTS, "part").mapInArrow(add, schema).collect()
    counts = np.zeros((_PARTS, cells))
    for part, values in summed:
        counts[part] = np.frombuffer(values, np.uint64)
    excess = counts.ravel() - counts.mean()
    return np.where(excess > 8 + 6 * math.sqrt(counts.mean()), np.log2(np.maximum(excess, 1)), 0).astype(np.uint8)


def _signed(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, row_key, n, key, shape, prefix): key is one value for each distinct set, null for an empty one.

    ``shape`` is twice the set's size, plus 1 for a costly one. Within a task only the first of several equal sets has a prefix.
    """
    levels = docs.sparkSession.sparkContext.broadcast(frequency_levels(docs, size))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for at, texts in blocks(batch.column(2)):
                rows = []
                for members in shingle_sets(texts, size):
                    n = len(members)
                    if not n:
                        rows.append((0, None, None, None))
                        continue
                    key = set_key(members)
                    if key in seen:
                        rows.append((n, key, None, None))
                        continue
                    seen.add(key)
                    level = levels.value[(members >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
                    order = np.argsort(level, kind="stable")  # members come sorted by hash
                    least = -(-percent * n // 100)
                    costly = level[order[: n - least + 1]].any()
                    more = 1 + n * (COSTLY if costly else CHEAP) // 100
                    rows.append((n, key, 2 * n + costly, members[order[: n - least + more]].view(np.int64)))
                n, key, shape, prefix = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [*(x.slice(at, len(texts)) for x in batch.columns[:2]), pa.array(n, pa.int32()), pa.array(key, pa.int64()), pa.array(shape, pa.int32()), pa.array(prefix, pa.list_(pa.int64()))],
                    names=["doc_id", "row_key", "n", "key", "shape", "prefix"],
                )

    return docs.mapInArrow(sign, "doc_id long, row_key long, n int, key long, shape int, prefix array<long>")


def set_key(members: np.ndarray) -> int:
    """One 64-bit value for a sorted set of hashes."""
    mixed = members * np.uint64(0xD6E8FEB86659FD93)
    return int((mixed ^ (mixed >> np.uint64(29))).sum(dtype=np.uint64).view(np.int64))


def _shares(df: DataFrame, column: str) -> list[DataFrame]:
    """``df`` in ``ROUNDS`` parts by a column of hashes."""
    return [df.where(F.pmod(column, F.lit(ROUNDS)) == k) for k in range(ROUNDS)]


def _shared(postings: DataFrame) -> DataFrame:
    """Postings whose shingle is in the prefix of another set too, with the number of rows that hold it."""
    same = Window.partitionBy("shingle")
    ends = postings.withColumns({"low": F.min("key").over(same), "high": F.max("key").over(same), "holders": F.count("*").over(same)})
    return ends.where("low != high").drop("low", "high").distinct()


def _common_links(shared: DataFrame) -> DataFrame:
    """Links (a, b) by way of shingles with many holders, each to its smallest holder.

    Sets that need such links share more than ``spare`` of these shingles. So each set can do without
    half of that many and two of them still meet; it leaves out smallest holders to which fewest of its shingles lead.
    """
    spare = "(3 * need div 4)"
    rich = shared.where(f"often > {spare}").withColumn("low", F.min("key").over(Window.partitionBy("shingle")))
    led = rich.groupBy("key", "low").agg(F.count("*").alias("count"), F.first("need").alias("need"))
    led = led.withColumn("so_far", F.sum("count").over(Window.partitionBy("key").orderBy("count", "low")))
    return led.where(f"so_far > {spare} div 2").select(F.col("key").alias("a"), F.col("low").alias("b"))


def _families(signed: DataFrame, percent: int) -> DataFrame:
    """(key, family) of the sets that may have a similar one; similar sets are in one family.

    Similar sets share ``asked`` members of their prefixes or more. Either a quarter of these have few
    holders, which is counted for each pair, or three quarters have many. One common phrase alone links nothing.
    ``signed`` is discarded once its prefixes are matched.
    """
    postings = signed.where("prefix is not null").select("key", "shape", F.explode("prefix").alias("shingle"))
    size = "(shape div 2)"
    need = F.expr(f"1 + ceil({size} * {percent} / 100) * {CHEAP} div 100")  # also where the other set is the smaller one
    asked = F.expr(f"1 + {size} * if(shape % 2 = 1, {COSTLY}, {CHEAP}) div 100")
    tables = [stored(_shared(share), "jaccard") for share in _shares(postings, "shingle")]
    discard(signed)
    shared = reduce(DataFrame.unionByName, tables)
    often = F.count(F.when(F.col("holders") > FEW, 1)).alias("often")
    for _ in range(2):  # a set whose shared shingles are too few goes, and so may its partners
        enough = shared.groupBy("key", "shape").agg(F.count("*").alias("count"), often).where(F.col("count") >= need).select("key", "often")
        shared = stored(_shared(shared.select("key", "shape", "shingle").join(enough, "key")), "jaccard")
        for table in tables:
            discard(table)
        tables = [shared]
    shared = shared.withColumns({"asked": asked, "size": F.expr(size), "need": need})
    few = shared.where(F.col("holders") <= FEW).select("shingle", "key", "asked", "size", "often")
    other = few.select("shingle", *[F.col(x).alias(f"{x}_") for x in ("key", "asked", "size", "often")])
    pairs = few.join(other, "shingle").where(f"key > key_ and 100 * least(size, size_) >= {percent} * greatest(size, size_)")
    pairs = pairs.groupBy("key", "key_").agg(
        F.count("*").alias("found"), F.min(F.least("asked", "asked_")).alias("asked"), F.min(F.least("often", "often_")).alias("often")
    )
    edges = pairs.where("found + least(often, 3 * asked div 4) >= asked").select(F.col("key").alias("a"), F.col("key_").alias("b"))
    linked = components(edges.unionByName(_common_links(shared.where(F.col("holders") > FEW))))
    discard(tables[0])
    return linked.select(F.col("node").alias("key"), F.col("component").alias("family"))


def linked_pairs(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Index pairs (later, earlier) of sets with a similarity of ``percent`` or more."""
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(token, kind="stable")
    first = np.concatenate([[0], np.cumsum(np.bincount(token))])
    holders, at = owner[order], np.concatenate([[0], np.cumsum(sizes)])
    for k in range(1, len(sets)):
        own = token[at[k] : at[k + 1]]
        count = first[own + 1] - first[own]
        own, count = own[count > 1], count[count > 1]
        if not len(own):
            continue
        places = np.arange(count.sum()) + np.repeat(first[own] - np.cumsum(count) + count, count)
        both = np.bincount(holders[places], minlength=len(sets))[:k]
        for other in np.flatnonzero((both > 0) & (100 * both >= percent * (sizes[:k] + sizes[k] - both))):
            yield k, int(other)


def _links(docs: DataFrame, rows: DataFrame, families: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the similar sets of each family, from whole texts.

    A large family is cut into blocks and each pair of blocks is one group, so that a group
    is bounded whatever the family's size.
    """
    one = rows.where("key is not null").groupBy("key").agg(F.min_by("row_key", F.struct("row_key")).alias("row_key"), F.max("n").alias("n"))
    members = one.join(families, "key")
    cuts = members.groupBy("family").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("cuts"), F.count("*").alias("in_family")).where("in_family > 1")
    members = stored(members.join(cuts, "family").select("row_key", "key", "family", "cuts", F.pmod(F.hash("key"), "cuts").alias("cut")), "jaccard")
    fetched = [stored(a.join(b, "row_key"), "jaccard") for a, b in zip(_shares(members, "row_key"), _shares(docs, "row_key"), strict=True)]
    texts = reduce(DataFrame.unionByName, fetched)
    other = F.explode(F.expr("if(cuts = 1, array(0), filter(sequence(0, cuts - 1), x -> x != cut))")).alias("other")
    groups = texts.select("family", "key", "text", "cut", other).select("family", F.least("cut", "other").alias("i"), F.greatest("cut", "other").alias("j"), "key", "text")

    def verify(group: pa.Table) -> pa.Table:
        keys, sets = [], []
        known: set[int] = set()
        wanted = group.column("key").to_pylist()
        for at, texts in blocks(group.column("text").combine_chunks()):
            for k, members in enumerate(shingle_sets(texts, size), at):
                if wanted[k] not in known:  # the same row may come repeatedly
                    known.add(wanted[k])
                    keys.append(wanted[k])
                    sets.append(members)
        root = list(range(len(keys)))

        def top(k: int) -> int:
            while root[k] != k:
                root[k] = k = root[root[k]]
            return k

        edges = []
        for k, other in linked_pairs(sets, percent) if len(sets) > 1 else ():
            if top(k) != top(other):
                root[top(k)] = top(other)
                edges.append((keys[k], keys[other]))
        return pa.table({"a": pa.array([x for x, _ in edges], pa.int64()), "b": pa.array([x for _, x in edges], pa.int64())})

    links = stored(groups.groupBy("family", "i", "j").applyInArrow(verify, "a long, b long"), "jaccard")
    for table in fetched:
        discard(table)
    return links


def jaccard_components(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id, row_key, first_row) for every row of ``docs`` (doc_id, text).

    A document's set holds its distinct runs of ``size`` words, A-Z lower-cased; fewer words
    make one run. Two documents link when the sets' intersection has at least ``percent``
    hundredths of their union; component_id is the smallest doc_id that links lead to and
    first_row that row's key. A text that is null or has no word links with nothing. Repeated
    rows stay, each with its result; other columns are ignored. Shingles are compared by
    64-bit hashes.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row_key"), F.col("text").cast("string").alias("text"))
    signed = stored(_signed(docs, size, percent), "jaccard")
    rows = stored(signed.select("doc_id", "row_key", "n", "key"), "jaccard")
    links = components(_links(docs, rows, _families(signed, percent), size, percent))
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_key")
    keys = rows.where("key is not null").groupBy("key").agg(F.min(place).alias("low"))
    keys = keys.join(links.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    lowest = keys.groupBy("component").agg(F.min("low").alias("first"))
    found = keys.join(lowest, "component").select("key", "first")
    return rows.select("doc_id", F.col("n").cast("long").alias("n_shingles"), "row_key", "key").join(found, "key", "left").select(
        "doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"), "row_key", F.coalesce("first.row_key", "row_key").alias("first_row")
    )


def keep_one(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with one row left of each group of near-duplicates, the one of the smallest doc_id."""
    kept = jaccard_components(docs, size, percent).where("row_key = first_row").select(F.col("row_key").alias("_row")).distinct()
    copies = Window.partitionBy("_row").orderBy("_row")
    joined = docs.withColumn("_own", row_key()).join(kept, F.col("_own") == F.col("_row"))
    return joined.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_own", "_row", "_copy")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicates among all ``documents``: five-word runs, three quarters in common."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    return jaccard_components(docs).drop("row_key", "first_row")
