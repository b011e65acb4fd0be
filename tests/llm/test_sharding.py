"""Equal texts stay together as far as shards have room."""

from __future__ import annotations

from collections import defaultdict

from tickspark.llm import sharding


def test_large_group_takes_fewest_shards_and_small_ones_stay_whole(spark):
    texts = ["large"] * 320 + [f"small {k // 3}" for k in range(300)] + [f"single {k}" for k in range(343)]
    rows = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    shards, sizes = defaultdict(set), defaultdict(int)
    for x in rows:
        shards[texts[x["doc_id"]]].add(x["shard"])
        sizes[x["shard"]] += 1
    assert sorted(sizes.values()) == [60] * 13 + [61] * 3
    assert len(shards.pop("large")) == 6
    assert all(len(x) == 1 for x in shards.values())


def test_groups_without_any_single_rows(spark):
    texts = [f"small {k // 3}" for k in range(330)]
    rows = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == 330 and {sum(x["shard"] == k for x in rows) for k in range(16)} == {20, 21}
