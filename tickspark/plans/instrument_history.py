"""History of instruments' trading terms over the master snapshots, extended as snapshots arrive.

The store keeps runs of snapshots with equal terms. Runs that have ended are written once; the
ones that reach the latest snapshot are open. New snapshots are compared with the open runs only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickspark.plans.store import commit_run, committed_runs, new_run_id

KEY = ["exchange_segment", "exchange_instrument_id"]
TERMS = ["name", "description", "series", "tick_size", "lot_size", "freeze_qty"]
HISTORY_DDL = (
    "exchange_segment string, exchange_instrument_id bigint, valid_from date, valid_to date, change string, name string, "
    "description string, series string, tick_size decimal(12,2), lot_size int, freeze_qty int"
)


def term_runs(listed: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Longest runs of successive snapshots that list an instrument with equal terms.

    ``listed`` has an instrument's terms in each snapshot, with ``valid_from`` and ``change`` set on
    those that continue an earlier run; ``snapshots`` has each segment's dates. A null term is that
    of the snapshot before, if that lists the instrument. An instrument has at most one row per snapshot.
    """
    dates = Window.partitionBy("exchange_segment").orderBy("snapshot_date")
    numbered = snapshots.select("exchange_segment", "snapshot_date", F.row_number().over(dates).alias("_n"), F.lead("snapshot_date").over(dates).alias("_next"))
    own = Window.partitionBy(*KEY).orderBy("_n")
    rows = listed.join(numbered, ["exchange_segment", "snapshot_date"])
    rows = rows.withColumn("_listed", F.col("_n") - F.row_number().over(own))  # the same throughout an unbroken listing
    upto = Window.partitionBy(*KEY, "_listed").orderBy("_n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({c: F.last(c, ignorenulls=True).over(upto) for c in TERMS})
    within = Window.partitionBy(*KEY, "_listed").orderBy("_n")
    terms = F.struct(*TERMS)
    rows = rows.withColumn("_last", F.lag(terms).over(within))
    new = F.col("_last").isNull() | ~terms.eqNullSafe(F.col("_last"))
    rows = rows.withColumn("_run", F.sum(new.cast("int")).over(within))
    first = F.struct(
        F.coalesce("valid_from", "snapshot_date").alias("valid_from"),
        F.coalesce("change", F.when(F.col("_last").isNull(), F.lit("listed")).otherwise(F.lit("changed"))).alias("change"),
    )
    runs = rows.groupBy(*KEY, "_listed", "_run").agg(
        F.min_by(first, "_n").alias("_f"), F.max_by(F.struct(F.col("_next").alias("valid_to"), *TERMS), "_n").alias("_t"))
    return runs.select(*KEY, "_f.valid_from", "_t.valid_to", "_f.change", *[f"_t.{c}" for c in TERMS])


def read_history(spark: SparkSession, store: str) -> DataFrame:
    """All ended runs, and the open ones as of the latest snapshot."""
    loads = sorted(committed_runs(spark, store), key=lambda r: r["load"])
    if not loads:
        return spark.createDataFrame([], HISTORY_DDL)
    rows = spark.read.schema(f"{HISTORY_DDL}, run_id string, ended boolean").parquet(os.path.join(store, "runs"))
    ended = F.col("ended") & F.col("run_id").isin([r["run_id"] for r in loads])
    return rows.where(ended | (~F.col("ended") & (F.col("run_id") == loads[-1]["run_id"]))).drop("run_id", "ended")


def instrument_history_job(spark: SparkSession, master: DataFrame, store: str) -> DataFrame:
    """Extend the history under ``store`` by the snapshots of ``master`` after the latest stored one of their segment."""
    loads = sorted(committed_runs(spark, store), key=lambda r: r["load"])
    latest = loads[-1]["latest"] if loads else {}
    segment, day = F.col("exchange_segment"), F.col("snapshot_date")
    stored = F.lit(None).cast("date")
    for name, date in latest.items():
        stored = F.when(segment == name, F.lit(date).cast("date")).otherwise(stored)
    new = master.filter(segment.isNotNull() & (stored.isNull() | (day > stored)))
    # One row for each segment.
    found = {r["exchange_segment"]: str(r["d"]) for r in new.groupBy("exchange_segment").agg(F.max("snapshot_date").alias("d")).collect()}
    if found:
        listed = new.select(*KEY, "snapshot_date", *TERMS, F.lit(None).cast("date").alias("valid_from"), F.lit(None).cast("string").alias("change"))
        snapshots = new.select("exchange_segment", "snapshot_date").distinct()
        if latest:
            still_open = read_history(spark, store).filter(F.col("valid_to").isNull()).withColumn("snapshot_date", stored)
            listed = listed.unionByName(still_open.select(*listed.columns))
            snapshots = snapshots.unionByName(spark.createDataFrame(list(latest.items()), "exchange_segment string, d string").select(
                "exchange_segment", F.col("d").cast("date").alias("snapshot_date")))
        run_id = new_run_id()
        runs = term_runs(listed, snapshots).withColumn("ended", F.col("valid_to").isNotNull())
        runs.write.mode("errorifexists").partitionBy("ended").parquet(os.path.join(store, "runs", f"run_id={run_id}"))
        commit_run(spark, store, run_id, {"run_id": run_id, "load": len(loads), "latest": latest | found})
    return read_history(spark, store)
