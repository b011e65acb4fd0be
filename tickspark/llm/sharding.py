"""Balanced shards that keep linked documents together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.llm.ranking import running_total
from tickspark.llm.storage import stored
from tickspark.sources.tables import table_path


#: Rounds of moves at most, and rows of a group that are joined with it in one place.
ROUNDS, PART = 8, 4096


def propagate_labels(votes: DataFrame, room: list[int], rounds: int = ROUNDS) -> DataFrame:
    """Move groups that lie in several shards to the one where most of their rows are.

    ``votes`` has (link, chunk, shard, n): how many rows of a group each shard holds; shards beyond
    the last of ``room`` stand for rows without a place yet. In each round a split group wants the
    shard with most of its votes among those that can take all of it, then the one with most room.
    A shard takes newcomers, in a fixed random order, while its rows stay within its room; what
    they leave makes room for the next round. It ends when nobody moves.
    """
    votes = stored(votes, "sharding-votes")
    for _ in range(rounds):
        held = dict(votes.groupBy("shard").agg(F.sum("n")).collect())  # one row for each shard
        free = F.array(*[F.lit(x - held.get(k, 0)).cast("long") for k, x in enumerate(room)])
        groups = votes.groupBy("link", "chunk").agg(F.sum("n").alias("size"), F.map_from_entries(F.collect_list(F.struct("shard", "n"))).alias("held"))
        choices = F.transform(F.sequence(F.lit(0), F.lit(len(room) - 1)), lambda k: F.struct(
            F.coalesce(F.try_element_at("held", k), F.lit(0)).cast("long").alias("votes"), F.get(free, k).alias("free"), k.alias("shard")))
        asking = groups.where((F.size("held") > 1) | F.exists(F.map_keys("held"), lambda k: k >= len(room)))
        asking = asking.withColumn("best", F.array_max(F.filter(choices, lambda x: x["free"] + x["votes"] >= F.col("size")))).where("best is not null")
        asking = stored(asking.select("link", "chunk", F.col("best.shard").alias("wanted"), (F.col("size") - F.col("best.votes")).alias("need")), "sharding-asking")
        taken = running_total(asking, ["wanted"], "need", ["link", "chunk"], "before").where(F.col("before") + F.col("need") <= F.get(free, F.col("wanted")))
        taken = stored(taken.select("link", "chunk", "wanted"), "sharding-taken")
        if taken.isEmpty():
            break
        moved = votes.join(taken, ["link", "chunk"], "left").groupBy("link", "chunk", F.coalesce("wanted", "shard").alias("shard"))
        votes = stored(moved.agg(F.sum("n").alias("n")), "sharding-votes")
    return votes


def place_links(members: DataFrame, room: list[int]) -> DataFrame:
    """(row, shard) for ``members`` (row, link), so that as few links as possible lie in several shards.

    A link with more rows than a shard has places fills whole shards; its rest counts as a group
    like any other. At first groups fill one shard after another, so only those on a border lie in
    two; :func:`propagate_labels` then brings these together. Rows after the last border that find
    no group's shard have no result.
    """
    shards, quota = len(room), min(room)
    if not quota:
        return members.select("row", F.lit(0).alias("shard")).limit(0)
    ranked = running_total(members, ["link"], 1, ["row"], "rank")
    ranked = stored(ranked.select("row", "link", F.expr(f"rank div {quota}").alias("chunk"), F.expr(f"rank % {quota}").alias("place")), "sharding")
    groups = stored(ranked.groupBy("link", "chunk").agg(F.count("*").alias("size")).withColumn("full", F.col("size") == quota), "sharding")
    n_full = groups.agg(F.count_if("full")).first()[0]
    start = F.col("start") + F.when(F.col("full"), 0).otherwise(n_full * quota)
    groups = stored(running_total(groups, ["full"], "size", ["link", "chunk"], "start").select("link", "chunk", "size", start.alias("start")), "sharding")
    end = F.col("start") + F.col("size")
    first, last = F.expr(f"start div {quota}"), F.expr(f"(start + size - 1) div {quota}")
    # A group is no larger than a shard, so it lies in two at most.
    spans = groups.select("link", "chunk", F.explode(F.array_distinct(F.array(first, last))).alias("shard"), "start", end.alias("end"))
    inside = F.least("end", (F.col("shard") + 1) * quota) - F.greatest("start", F.col("shard") * quota)
    votes = propagate_labels(spans.select("link", "chunk", F.least("shard", F.lit(shards)).cast("int").alias("shard"), inside.alias("n")), room)
    whole = votes.groupBy("link", "chunk").agg(F.min("shard").alias("target"), F.count("*").alias("parts"))
    labels = groups.join(whole, ["link", "chunk"]).select(
        "link", "chunk", "start", F.when(F.col("parts") == 1, F.col("target")).alias("target"), F.explode(F.sequence(F.lit(0), F.expr(f"(size - 1) div {PART}"))).alias("part"))
    placed = ranked.withColumn("part", F.expr(f"place div {PART}")).join(labels, ["link", "chunk", "part"])
    placed = placed.select("row", F.coalesce("target", F.expr(f"(start + place) div {quota}")).cast("int").alias("shard"))
    return stored(placed.where(F.col("shard") < shards), "sharding")


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) for every row of ``docs`` (doc_id, text).

    Shards hold equally many rows, or one more or less (the law ``rows``). Rows of equal texts
    are linked and go to one shard as far as its quota allows; rows without a link fill the
    rest. ``size`` is the text's bytes plus 1, ``slot`` the row's place in its shard. A null
    text has no bytes and no link; repeated rows are rows of their own.
    """
    narrow = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"), F.xxhash64(F.lit(1), "text").alias("link"), F.col("text").isNull().alias("alone"),
    )
    narrow = stored(narrow, "sharding")
    rows = stored(running_total(narrow, [], 1, ["doc_id", "link"], "row"), "sharding")
    total = rows.count()
    room = [total // shards + (k < total % shards) for k in range(shards)]
    groups = rows.where("not alone").groupBy("link").count().where("count > 1").select("link")
    linked = stored(rows.where("not alone").join(groups, "link").select("row", "link"), "sharding")
    placed = place_links(linked, room)
    held = dict(placed.groupBy("shard").count().collect())
    ends = [sum(room[j] - held.get(j, 0) for j in range(k + 1)) for k in range(shards)]
    others = stored(rows.join(placed, "row", "left_anti").select("row"), "sharding")
    filled = running_total(others, [], 1, ["row"], "place").select(
        "row", F.size(F.filter(F.array(*[F.lit(x).cast("long") for x in ends]), lambda end: end <= F.col("place"))).alias("shard")
    )
    sharded = stored(rows.join(placed.unionByName(filled), "row"), "sharding")
    return running_total(sharded, ["shard"], 1, ["row"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All ``documents`` in 16 shards."""
    return shard_documents(spark.read.parquet(table_path(tables, "documents")))
