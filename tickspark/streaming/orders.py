"""Streaming order watch: one outcome per order once its fill window has closed in event time.

The stream keeps one small row per order: its first poll and its earliest Filled poll. An order's
outcome is final when the watermark passes first poll + timeout, and is stored once. The row stays
in the stream's state, because an order may be polled again at any time: such a poll finds the
same first poll, and so the outcome that is stored already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.functions.text import iso_seconds, money_text
from tickspark.operators.orders import DEFAULT_TIMEOUT_SECONDS
from tickspark.streaming.runner import merge_updates, run_updates, watermark_passed

OUTCOME_DDL = "app_order_id bigint, outcome string, fill_price decimal(12,2), fill_time timestamp_ntz"


def _after(timeout: float) -> F.Column:
    return F.col("first_poll") + F.make_dt_interval(secs=F.lit(timeout).cast("decimal(18,6)"))


def order_outcomes(events: DataFrame, timeout: float = DEFAULT_TIMEOUT_SECONDS) -> DataFrame:
    """Outcome of each order as its events so far tell, with its first poll; for a stream or a batch.

    ``filled`` with price and time if a Filled event was polled within ``timeout`` seconds of the
    first poll, else ``timed_out``.
    """
    is_fill = F.col("order_status") == "Filled"
    per = events.groupBy("app_order_id").agg(
        F.min("polled_at").alias("first_poll"),
        F.min_by(F.struct("polled_at", "order_average_traded_price", "last_update_datetime"),
                 F.when(is_fill, F.struct("polled_at", "event_id"))).alias("_fill"),
    )
    filled = F.col("_fill.polled_at").isNotNull() & (F.col("_fill.polled_at") <= _after(timeout))
    return per.select(
        "app_order_id",
        F.when(filled, F.lit("filled")).otherwise(F.lit("timed_out")).alias("outcome"),
        F.when(filled, money_text(F.col("_fill.order_average_traded_price"))).alias("fill_price"),
        F.when(filled, iso_seconds(F.col("_fill.last_update_datetime"))).alias("fill_time"),
        "first_poll",
    )


def run_order_outcomes(events: DataFrame, folder: str, timeout: float = DEFAULT_TIMEOUT_SECONDS, delay: str = "2 minutes") -> DataFrame:
    """Run an order-event stream into ``folder``; returns final outcomes, and open orders as they stand."""
    timed = events.withColumn("_et", F.col("polled_at").cast("timestamp")).withWatermark("_et", delay)
    _, watermark = run_updates(order_outcomes(timed, timeout), folder, "stream_order_outcomes")
    closed = watermark_passed(watermark, _after(timeout))
    outcomes = merge_updates(
        events.sparkSession, folder, f"{OUTCOME_DDL}, first_poll timestamp_ntz", ["app_order_id"], F.to_date("first_poll"), closed
    )
    return outcomes.drop("first_poll")


# DuckDB statement of what a full replay returns, over views named after the tables.
STREAM_ORDER_OUTCOMES_SQL = """
WITH a AS (
  SELECT app_order_id, min(polled_at) AS first,
         arg_min(polled_at, (polled_at, event_id)) FILTER (WHERE order_status = 'Filled') AS fill_at,
         arg_min(order_average_traded_price, (polled_at, event_id)) FILTER (WHERE order_status = 'Filled') AS fill_text,
         arg_min(last_update_datetime, (polled_at, event_id)) FILTER (WHERE order_status = 'Filled') AS fill_upd
  FROM order_events GROUP BY 1)
SELECT app_order_id,
       CASE WHEN fill_at <= first + INTERVAL 27500 MILLISECOND THEN 'filled' ELSE 'timed_out' END AS outcome,
       CASE WHEN fill_at <= first + INTERVAL 27500 MILLISECOND
            THEN try_cast(nullif(trim(replace(fill_text, ',', '')), '') AS DECIMAL(12,2)) END AS fill_price,
       CASE WHEN fill_at <= first + INTERVAL 27500 MILLISECOND
            THEN try_cast(substr(fill_upd, 1, 19) AS TIMESTAMP) END AS fill_time
FROM a
"""
