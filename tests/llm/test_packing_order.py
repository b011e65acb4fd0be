"""Sequences follow the order of a stored table."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tickspark.llm import packing
from tickspark.llm.storage import stored


def test_later_rows_have_later_sequences(spark):
    docs = spark.range(4000).select((4000 - F.col("id")).alias("doc_id"), F.expr("repeat('word ', int(id * 7 % 300) + 1)").alias("text"))
    ordered = stored(docs.repartition(5).orderBy(F.col("doc_id").desc()), "test")
    rows = packing.pack_in_order(ordered, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).orderBy("sequence_id", "offset").collect()
    at = [(4000 - x["doc_id"]) * packing.STRETCHES // 4000 for x in rows]
    assert len(rows) == 4000 and at == sorted(at)
