"""Reading the stored tables with their fixed schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickspark.schemas import TABLE_DDL


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a table folder (one Parquet file or folder per table)."""
    single = os.path.join(root, f"{name}.parquet")
    if os.path.exists(single) or "://" in root:
        return single
    return os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema (no inference)."""
    return spark.read.schema(TABLE_DDL[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, root).option_bars``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_DDL:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster when the scan yields fewer splits than cores.

    CPU-heavy decoding (JSON, text splitting) runs one task per split; a table
    stored as a few large row groups would otherwise decode on a few cores.
    A large table already has more splits than cores and passes unchanged, so
    no shuffle is added where the scan is already parallel.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
