"""Daily instrument-master load and dated snapshots.

``master_ingest_job`` parses the dump lines of every snapshot not yet stored,
sets bad lines aside with their reason, appends the typed master partitioned
by ``snapshot_date`` and reports rows read, kept and quarantined per snapshot.
Snapshots already written are reused: never rebuilt, never rewritten.

``master_snapshot_job`` keeps one CSV copy (with header) per date and returns
the stored rows when that date already exists.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.plans.store import overwrite_partitions, partition_values, path_exists
from tickspark.schemas import MASTER_COLUMNS, MASTER_FIELDS
from tickspark.sources.master import master_ingest_frames

MASTER_DDL = "snapshot_date date, " + ", ".join(f"{n} {t}" for n, t in MASTER_FIELDS) + ", field_count int"


def master_ingest_job(spark: SparkSession, dumps: DataFrame, store: str) -> DataFrame:
    """Load every new snapshot into ``store``; returns the typed master of all stored snapshots."""
    master_path = os.path.join(store, "master")
    done = partition_values(spark, os.path.join(store, "load_report"), "snapshot_date")
    todo = dumps.filter(~F.col("snapshot_date").cast("string").isin(done)) if done else dumps
    master, quarantine = master_ingest_frames(todo)
    master = master.cache()
    quarantine = quarantine.cache()
    read = todo.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("rows_read"))
    kept = master.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("rows_kept"))
    bad = quarantine.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("rows_quarantined"))
    report = read.join(kept, "snapshot_date", "left").join(bad, "snapshot_date", "left").select(
        "snapshot_date", "rows_read",
        F.coalesce("rows_kept", F.lit(0)).alias("rows_kept"),
        F.coalesce("rows_quarantined", F.lit(0)).alias("rows_quarantined"),
    )
    # The report comes last and marks its dates as stored. A run that stopped earlier is repeated
    # for the same dates, whose partitions are then replaced.
    for table, name in ((master, "master"), (quarantine, "quarantine"), (report, "load_report")):
        overwrite_partitions(table, os.path.join(store, name), ["snapshot_date"])
    master.unpersist()
    quarantine.unpersist()
    return spark.read.schema(MASTER_DDL).parquet(master_path).select(*MASTER_COLUMNS)


def load_report(spark: SparkSession, store: str) -> DataFrame:
    """Rows read, kept and quarantined per stored snapshot."""
    return spark.read.parquet(os.path.join(store, "load_report"))


def master_snapshot_job(spark: SparkSession, dumps: DataFrame, store: str, as_of=None) -> DataFrame:
    """The typed master of snapshot ``as_of`` (default: latest), written once as CSV and reused.

    An ``as_of`` without dump lines gives no rows (and writes nothing).
    """
    if as_of is None:
        as_of = dumps.agg(F.max("snapshot_date")).first()[0]
    path = os.path.join(store, f"snapshot_date={as_of}")
    if not path_exists(spark, os.path.join(path, "_SUCCESS")):
        day_dumps = dumps.filter(F.col("snapshot_date") == F.lit(as_of).cast("date"))
        master, _ = master_ingest_frames(day_dumps)
        rows = master.drop("snapshot_date")
        if rows.limit(1).count() == 0:
            return spark.createDataFrame([], MASTER_DDL)
        rows.write.mode("overwrite").option("header", "true").csv(path)
    stored = (
        spark.read.schema(MASTER_DDL.replace("snapshot_date date, ", ""))
        .option("header", "true")
        .option("enforceSchema", "false")
        .csv(path)
    )
    return stored.select(F.lit(as_of).cast("date").alias("snapshot_date"), *MASTER_COLUMNS[1:])
