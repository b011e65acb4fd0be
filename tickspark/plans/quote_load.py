"""Quote-log ingestion: classified responses and typed ticks, each response once.

Each run takes the responses whose msg_id no committed run has, in whatever order they arrive,
and decodes them once into a staging table of its own. From that it writes the ticks,
partitioned by run and exchange date, the other responses with their class, and the ids it took;
then it commits the run with its msg_id range.
Readers see committed runs only, so a run stopped midway leaves nothing
visible and the next run redoes its range.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.plans.store import commit_run, committed_runs, delete_own, new_run_id
from tickspark.sources.quotes import TICK_COLUMNS, decoded_responses, split_responses

TICKS_DDL = (
    "msg_id bigint, pos int, received_at timestamp_ntz, message_code int, exchange_segment int, "
    "exchange_instrument_id bigint, price decimal(12,2), exchange_time timestamp_ntz"
)


def unseen_responses(spark: SparkSession, quote_log: DataFrame, store: str, runs: list[dict]) -> DataFrame:
    """Responses whose msg_id is in no committed run; only runs whose range meets the batch's are looked into."""
    batch = quote_log.agg(F.min("msg_id").alias("lo"), F.max("msg_id").alias("hi")).first()
    near = [r["run_id"] for r in runs if batch["hi"] is not None and r["lo"] <= batch["hi"] and r["hi"] >= batch["lo"]]
    if not near:
        return quote_log
    seen = spark.read.schema("msg_id bigint, run_id string").parquet(os.path.join(store, "ids"))
    return quote_log.join(seen.where(F.col("run_id").isin(near)).select("msg_id"), "msg_id", "left_anti")


def quote_ingest_job(spark: SparkSession, quote_log: DataFrame, store: str) -> DataFrame:
    """Process every response that the store lacks; returns all committed ticks."""
    runs = committed_runs(spark, store)
    run_id = new_run_id()

    def folder(table: str) -> str:
        return os.path.join(store, table, f"run_id={run_id}")

    staging = folder("staging")
    todo = decoded_responses(unseen_responses(spark, quote_log, store, runs))
    todo.write.mode("errorifexists").parquet(staging)
    decoded = spark.read.schema(todo.schema).parquet(staging)
    span = decoded.agg(F.min("msg_id").alias("lo"), F.max("msg_id").alias("hi")).first()
    if span["hi"] is not None:
        ticks, aside = split_responses(decoded)
        # Each task writes a range of dates and instruments, so files follow the size of the batch.
        ticks = ticks.withColumn("exchange_date", F.to_date("exchange_time")).repartitionByRange(
            "exchange_date", "exchange_instrument_id", "exchange_time", "msg_id")
        ticks.write.mode("errorifexists").partitionBy("exchange_date").parquet(folder("ticks"))
        aside.write.mode("errorifexists").partitionBy("class").parquet(folder("quarantine"))
        decoded.select("msg_id").write.mode("errorifexists").parquet(folder("ids"))
        commit_run(spark, store, run_id, {"run_id": run_id, "lo": span["lo"], "hi": span["hi"]})
        runs = committed_runs(spark, store)
    delete_own(spark, staging)
    return committed_ticks(spark, store, runs)


def committed_ticks(spark: SparkSession, store: str, runs=None) -> DataFrame:
    runs = committed_runs(spark, store) if runs is None else runs
    if not runs:
        return spark.createDataFrame([], TICKS_DDL)
    ticks = spark.read.schema(TICKS_DDL + ", run_id string, exchange_date date").parquet(os.path.join(store, "ticks"))
    return ticks.where(F.col("run_id").isin([r["run_id"] for r in runs])).select(*TICK_COLUMNS)


def committed_quarantine(spark: SparkSession, store: str) -> DataFrame:
    aside = spark.read.parquet(os.path.join(store, "quarantine"))
    return aside.where(F.col("run_id").cast("string").isin([r["run_id"] for r in committed_runs(spark, store)])).drop("run_id")
