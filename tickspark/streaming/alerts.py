"""Stop alerts: open positions watched against the live quote stream.

A position is watched from its entry until its exit or the strategy's end time. The alerts
already raised are the stream's memory: a micro-batch looks only at positions without one, so
each is raised once, whatever happens between a restart and the next, and a position that has
its alert costs nothing more.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.operators.asof import asof_join
from tickspark.operators.positions import entry_settings, trimmed
from tickspark.plans.store import list_children
from tickspark.sources.quotes import stream_rows

ALERT_DDL = (
    "id bigint, exchange_instrument_id bigint, stop decimal(12,2), price decimal(12,2), "
    "exchange_time timestamp_ntz, received_at timestamp_ntz"
)
DEFAULT_END_TIME = "15:05:00"


def stop_watches(positions: DataFrame, params: DataFrame, contracts: DataFrame) -> DataFrame:
    """(id, exchange_instrument_id, txn_type, stop, day, watch_from, watch_to, exit_at) of each entry with a stop.

    A fill stored twice counts once. ``exit_at`` is the earliest later fill of the same strategy, broker,
    run and instrument on the other side; from then on the entry is no longer watched.
    """
    entries = entry_settings(positions, params, ("end_time",))
    paper = F.when(F.col("order_id").isNull(), F.col("id"))
    entries = entries.groupBy(F.col("order_id").alias("_order"), paper.alias("_paper")).agg(
        F.min_by(F.struct(*entries.columns), "id").alias("_e")
    ).select("_e.*")
    run = ["strategy_id", "broker_id", "run_counter", "instrument"]
    other = F.when(F.col("txn_type") == "S", F.lit("B")).otherwise(F.lit("S"))
    fills = trimmed(positions).select(*run, F.col("txn_type").alias("_side"), "entry_date")
    closed = asof_join(
        entries.withColumn("_side", other), fills, by=[*run, "_side"], left_time="entry_date", right_time="entry_date",
        values=["entry_date"], inclusive=False, out="_exit", direction="forward", bucket="month",
    )
    ids = contracts.select(F.col("contract").alias("instrument"), "exchange_instrument_id")
    end = F.to_timestamp_ntz(F.concat_ws(" ", F.to_date("entry_date").cast("string"), F.coalesce("end_time", F.lit(DEFAULT_END_TIME))))
    return closed.join(ids, "instrument").filter(F.col("stop").isNotNull()).select(
        "id", "exchange_instrument_id", "txn_type", "stop", F.to_date("entry_date").alias("day"),
        F.col("entry_date").alias("watch_from"), end.alias("watch_to"), F.col("_exit.entry_date").alias("exit_at"),
    )


def first_hits(ticks: DataFrame, watches: DataFrame) -> DataFrame:
    """The first tick by receipt that reaches each watched stop: at or above it for sold, at or below for bought entries."""
    t = ticks.filter((F.col("message_code") == 1501) & F.col("price").isNotNull()).withColumn("day", F.to_date("exchange_time"))
    inside = (
        F.col("exchange_time").between(F.col("watch_from"), F.col("watch_to"))
        & (F.col("exit_at").isNull() | (F.col("exchange_time") < F.col("exit_at")))
    )
    reached = F.when(F.col("txn_type") == "S", F.col("price") >= F.col("stop")).otherwise(F.col("price") <= F.col("stop"))
    hits = t.join(watches, ["exchange_instrument_id", "day"]).filter(inside & reached)
    first = F.struct("received_at", "msg_id", "pos")
    found = hits.groupBy("id").agg(F.min_by(F.struct("exchange_instrument_id", "stop", "price", "exchange_time", "received_at"), first).alias("_a"))
    return found.select("id", "_a.*")


def raised_alerts(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame:
    """All alerts under ``folder``, or only those of micro-batches before number ``before``."""
    if not list_children(spark, folder):
        return spark.createDataFrame([], ALERT_DDL)
    alerts = spark.read.schema(f"{ALERT_DDL}, batch_id bigint").parquet(folder)
    return (alerts if before is None else alerts.filter(F.col("batch_id") < before)).drop("batch_id")


def run_stop_alerts(quote_log_stream: DataFrame, watches: DataFrame, folder: str, trigger: dict | None = None) -> DataFrame:
    """Raise one alert per watched entry from a quote-log stream in receipt order; returns all raised so far.

    A micro-batch writes its alerts to a folder of its own, so a repeated one replaces its own
    alerts. No tick is too late: an old exchange time counts when its response arrives.
    """
    spark = watches.sparkSession
    alerts = os.path.join(folder, "alerts")

    def raise_new(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        waiting = watches.join(raised_alerts(session, alerts, batch_id), "id", "left_anti")
        first_hits(batch, waiting).write.mode("overwrite").parquet(os.path.join(alerts, f"batch_id={batch_id}"))

    query = (
        stream_rows(quote_log_stream).writeStream.foreachBatch(raise_new)
        .option("checkpointLocation", os.path.join(folder, "checkpoint")).queryName("stream_stop_alerts")
        .trigger(**(trigger or {"availableNow": True})).start()
    )
    query.awaitTermination()
    return raised_alerts(spark, alerts)


# DuckDB statement of the alerts, over views named after the tables.
def _stop_alerts_sql() -> str:
    from tickspark.operators.instruments import listed_contracts_sql
    from tickspark.operators.positions import STOP_LEVELS_SQL
    from tickspark.sources.quotes import QUOTE_PARSE_SQL

    return f"""
WITH p AS (SELECT id, strategy_id, broker_id, run_counter, order_id, trim(instrument) AS instrument, trim(txn_type) AS side, entry_date FROM positions),
s AS (SELECT strategy_id, arg_min(coalesce(end_time, '{DEFAULT_END_TIME}'), id) AS end_time FROM strategy_params GROUP BY 1),
e AS (SELECT p.*, l.stop, s.end_time FROM p JOIN ({STOP_LEVELS_SQL}) l ON p.id = l.id JOIN s ON p.strategy_id = s.strategy_id
      QUALIFY p.order_id IS NULL OR row_number() OVER (PARTITION BY p.order_id ORDER BY p.id) = 1),
w AS (SELECT e.id, e.side, e.stop, e.entry_date, CAST(e.entry_date AS DATE) + CAST(e.end_time AS TIME) AS until, e.instrument,
             (SELECT min(x.entry_date) FROM p x
              WHERE x.strategy_id = e.strategy_id AND x.broker_id = e.broker_id AND x.run_counter = e.run_counter
                AND x.instrument = e.instrument AND x.side <> e.side AND x.entry_date > e.entry_date) AS exit_at
      FROM e),
k AS MATERIALIZED (SELECT * FROM ({QUOTE_PARSE_SQL}) WHERE message_code = 1501 AND price IS NOT NULL)
SELECT w.id, k.exchange_instrument_id, CAST(w.stop AS DECIMAL(12,2)) AS stop, k.price, k.exchange_time, k.received_at
FROM w JOIN ({listed_contracts_sql()}) c ON w.instrument = c.contract
  JOIN k ON k.exchange_instrument_id = c.exchange_instrument_id AND k.exchange_time BETWEEN w.entry_date AND w.until
        AND (w.exit_at IS NULL OR k.exchange_time < w.exit_at)
        AND CASE w.side WHEN 'S' THEN k.price >= w.stop ELSE k.price <= w.stop END
QUALIFY row_number() OVER (PARTITION BY w.id ORDER BY k.received_at, k.msg_id, k.pos) = 1
"""


STREAM_STOP_ALERTS_SQL = _stop_alerts_sql()
