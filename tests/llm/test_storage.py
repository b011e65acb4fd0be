"""Intermediate tables and shuffles take disk space only while they are needed."""

import os
import random
import time
from pathlib import Path

import pyarrow as pa
import pytest

from tickspark.llm import jaccard
from tickspark.llm.storage import discard, small_batches, stored
from tickspark.session import ensure_checkpoint_dir


def shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {x for folder in folders for x in Path(folder.getPath()).rglob("shuffle_*.data")}


def table_files(spark, job):
    folder = Path(ensure_checkpoint_dir(spark).removeprefix("file:"), "tickspark", job)
    return set(folder.rglob("*.parquet"))


def test_a_stored_table_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    table = stored(spark.range(1000).repartition(3, "id"), "storage-test")
    until = time.time() + 20
    while shuffle_files(spark) - before and time.time() < until:  # they are deleted in the background
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert table.count() == 1000
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled", None) is None


def test_only_stored_tables_are_discarded(spark, tmp_path):
    spark.range(1000).write.parquet(str(tmp_path / "own"))
    own, table = spark.read.parquet(str(tmp_path / "own")), stored(spark.range(1000), "storage-test")
    discard(own)
    discard(table)
    assert own.count() == 1000
    with pytest.raises(Exception, match="FILE_NOT_EXIST|does not exist"):
        table.agg({"id": "sum"}).collect()


def test_small_batches_hold_few_large_rows(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)])], names=["n"])

    with small_batches(spark):
        found = spark.range(20).repartition(1).selectExpr("repeat('a', 1000000) text").mapInArrow(sizes, "n long").collect()
    assert sum(x.n for x in found) == 20
    assert max(x.n for x in found) <= 5


def test_near_duplicates_leave_no_prefixes_behind(spark):
    rng = random.Random(7)
    texts = [" ".join(str(rng.random()) for _ in range(1000)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate([*texts, *(x + " end" for x in texts[:30])])), "doc_id long, text string")
    before = table_files(spark, "jaccard")
    found = jaccard.jaccard_components(docs)
    prefixes = 300 * 250 * 8  # bytes of a quarter of each set's hashes; they lie in few files
    assert max(os.path.getsize(x) for x in table_files(spark, "jaccard") - before) < prefixes / 20
    assert found.select("component_id").distinct().count() == 300
