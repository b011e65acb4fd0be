"""Running a streaming job from files to a Parquet sink with a checkpoint.

``availableNow`` processes everything present and stops, so the same job runs
as a scheduled catch-up or continuously (``processingTime``). The checkpoint
folder holds offsets and state: a restarted job resumes where it stopped and
the file sink's commit log keeps output exactly-once.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.plans.store import commit_run, committed_runs, list_children, new_run_id
from tickspark.schemas import TABLE_DDL
from tickspark.sources.tables import table_path


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` under ``root`` as a file stream with its declared schema."""
    reader = spark.readStream.schema(TABLE_DDL[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(root, name)
    if path.endswith(".parquet"):
        # A file stream source lists a folder or a glob; a one-character class
        # turns the single-file table into a glob that matches only that file.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def run_to_parquet(stream: DataFrame, folder: str, query_name: str, output_mode: str = "append",
                   trigger: dict | None = None, partition_by: list[str] | None = None) -> str:
    """Run ``stream`` into ``folder/data`` with its checkpoint in ``folder/checkpoint``; returns the data path.

    With the default ``availableNow`` trigger the call returns once all
    available input is processed.
    """
    data = os.path.join(folder, "data")
    writer = (
        stream.writeStream.format("parquet")
        .option("path", data)
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .outputMode(output_mode)
        .queryName(query_name)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return data


def run_updates(stream: DataFrame, folder: str, query_name: str, trigger: dict | None = None) -> tuple[str, str | None]:
    """Run an aggregating ``stream`` in update mode; each micro-batch's changed rows go to their own folder.

    A batch writes ``folder/updates/batch_id=<n>`` with overwrite, so a retried
    batch replaces its own output and nothing is written twice. Returns the
    updates path and the final event-time watermark (ISO text, or None).
    """
    updates = os.path.join(folder, "updates")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(updates, f"batch_id={batch_id}"))

    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .queryName(query_name)
        .foreachBatch(write_batch)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    progress = query.lastProgress or {}
    return updates, (progress.get("eventTime") or {}).get("watermark")


def watermark_passed(watermark: str | None, moment: Column) -> Column:
    """Whether the final watermark of a run (see :func:`run_updates`) has reached ``moment``, a zoneless time."""
    if watermark is None:
        return F.lit(False)
    return moment <= F.lit(watermark).cast("timestamp").cast("timestamp_ntz")


def merge_updates(spark: SparkSession, folder: str, ddl: str, keys: list[str], day: Column, finished: Column) -> DataFrame:
    """Fold the updates written since the last merge into the results under ``folder``; returns all results.

    A key's latest version counts. A ``finished`` one is final: it is written once, and updates that
    still come for it are ignored. The others stay open and are read again by the next merge, along
    with the new updates and the final keys of the same days, and nothing else. ``day`` must not
    change between the versions of a key.
    """
    updates, results = os.path.join(folder, "updates"), os.path.join(folder, "results")
    merges = sorted(committed_runs(spark, folder), key=lambda m: m["batch"])
    last = merges[-1] if merges else {"batch": -1, "run_id": ""}
    numbers = [int(n.removeprefix("batch_id=")) for n in list_children(spark, updates) if n.startswith("batch_id=")]
    new = [n for n in numbers if n > last["batch"]]

    def stored() -> DataFrame:
        return spark.read.schema(f"{ddl}, run_id string, done boolean, day date").parquet(results)

    if new:
        rows = spark.read.schema(f"{ddl}, batch_id bigint").option("basePath", updates).parquet(
            *[os.path.join(updates, f"batch_id={n}") for n in new])
        columns = [c for c in rows.columns if c != "batch_id"]
        if merges:
            # One row for each day that the new updates touch.
            days = [r[0] for r in rows.select(day).distinct().collect()]
            final = stored().where(F.col("run_id").isin([m["run_id"] for m in merges]) & F.col("done") & F.col("day").isin(days))
            rows = rows.join(final.select(*keys), keys, "left_anti")
            still_open = stored().where((F.col("run_id") == last["run_id"]) & ~F.col("done"))
            rows = rows.unionByName(still_open.select(*columns, F.lit(-1).cast("bigint").alias("batch_id")))
        latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in columns if c not in keys]), "batch_id").alias("_r"))
        latest = latest.select(*keys, "_r.*").withColumns({"done": finished, "day": day})
        run_id = new_run_id()
        latest.repartitionByRange("done", "day", *keys).write.mode("errorifexists").partitionBy("done", "day").parquet(
            os.path.join(results, f"run_id={run_id}"))
        last = {"run_id": run_id, "batch": max(new)}
        commit_run(spark, folder, run_id, last)
        merges.append(last)
    if not merges:
        return spark.createDataFrame([], ddl)
    final = F.col("run_id").isin([m["run_id"] for m in merges]) & F.col("done")
    return stored().where(final | ((F.col("run_id") == last["run_id"]) & ~F.col("done"))).drop("run_id", "done", "day")
