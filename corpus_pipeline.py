"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder of the tables) and returns the documents that go on;
the last one returns the places of all pieces in the training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickspark.llm import jaccard, mixing, packing, quality, secret_scan
from tickspark.llm.storage import stored
from tickspark.sources.tables import table_path


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return jaccard.keep_one(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, live secrets masked."""
    return secret_scan.redact_secrets(docs, "source", "source")


def in_training_order(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, in training order."""
    return mixing.in_training_order(docs)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Places of all documents' tokens in sequences of 2048, which follow the training order."""
    return packing.pack_in_order(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("n-gram Jaccard join", distinct_documents),
    ("secret scans", without_secrets),
    ("mixing sources to target weights", in_training_order),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
