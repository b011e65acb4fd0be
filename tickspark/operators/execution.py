"""What orders cost against the market price at their placement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.functions.text import money_text
from tickspark.operators.asof import asof_join
from tickspark.operators.orders import CURRENT_STATE_SQL, _order_key, with_event_time


def placed_orders(events: DataFrame) -> DataFrame:
    """One row per order: strategy, side, instrument, placement time, latest state and seconds until it was filled."""
    state = ["exchange_instrument_id", "order_side", "order_status", "cumulative_quantity", "order_average_traded_price", "order_unique_identifier"]
    filled_at = F.min(F.when(F.col("order_status") == "Filled", F.col("event_time")))
    orders = with_event_time(events).groupBy("app_order_id").agg(
        F.max_by(F.struct(*state), _order_key()).alias("_e"),
        F.min("event_time").alias("placed_at"),
        filled_at.alias("_filled_at"),
    )
    strategy = F.regexp_extract("_e.order_unique_identifier", r"^([0-9]+)_", 1).try_cast("bigint")
    return orders.select(
        "app_order_id", strategy.alias("strategy_id"), "_e.exchange_instrument_id", "_e.order_side", "placed_at",
        (F.col("_e.order_status") == "Filled").alias("filled"),
        F.col("_e.cumulative_quantity").alias("quantity"),
        money_text("_e.order_average_traded_price").alias("average_price"),
        F.timestamp_diff("SECOND", "placed_at", "_filled_at").alias("fill_seconds"),
    )


def with_arrival_price(orders: DataFrame, ticks: DataFrame, segment: int = 2) -> DataFrame:
    """Orders with ``arrival``, the price of their instrument's latest tick of that day at or before placement."""
    traded = ticks.filter((F.col("message_code") == 1501) & (F.col("exchange_segment") == segment)).select(
        "exchange_instrument_id", F.to_date("exchange_time").alias("_day"), "exchange_time", "msg_id", "pos", "price"
    )
    priced = asof_join(
        orders.withColumn("_day", F.to_date("placed_at")), traded, by=["exchange_instrument_id", "_day"],
        left_time="placed_at", right_time="exchange_time", values=["price"], right_order=["msg_id", "pos"],
    )
    return priced.withColumn("arrival", F.col("asof.price")).drop("asof", "_day")


def execution_cost_report(orders: DataFrame) -> DataFrame:
    """Fill counts, cost against the arrival price and mean waiting time per strategy and side.

    Buying above the arrival price or selling below it costs. An order is priced when it is filled
    and has an average price and an arrival price above 0; others only count. Rounding is half away from zero.
    """
    priced = F.coalesce(F.col("filled") & F.col("average_price").isNotNull() & (F.col("arrival") > 0), F.lit(False))
    quantity = F.col("quantity").cast("decimal(12,0)")
    slip = (F.col("average_price") - F.col("arrival")) * F.when(F.col("order_side") == "BUY", 1).otherwise(-1).cast("decimal(1,0)")
    per = orders.withColumn("_priced", priced).groupBy("strategy_id", "order_side").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("filled").alias("filled"),
        F.count_if("_priced").alias("priced"),
        F.coalesce(F.sum(F.when(F.col("_priced"), F.col("arrival") * quantity)), F.lit(0)).cast("decimal(24,2)").alias("traded_value"),
        F.coalesce(F.sum(F.when(F.col("_priced"), slip * quantity)), F.lit(0)).cast("decimal(24,2)").alias("cost"),
        F.sum(F.when(F.col("filled"), F.col("fill_seconds"))).cast("decimal(18,0)").alias("_wait"),
        F.count(F.when(F.col("filled"), F.col("fill_seconds"))).cast("decimal(18,0)").alias("_waits"),
    )
    bps = F.round(F.col("cost") * 10000 / F.nullif("traded_value", F.lit(0)), 2)
    return per.select(
        "strategy_id", "order_side", "orders", "filled", "priced", "traded_value", "cost",
        bps.cast("decimal(18,2)").alias("cost_bps"),
        F.round(F.col("_wait") / F.nullif("_waits", F.lit(0)), 2).cast("decimal(18,2)").alias("fill_seconds"),
    )


# DuckDB statement of the report, over views named after the tables.
def _execution_cost_sql() -> str:
    from tickspark.sources.quotes import QUOTE_PARSE_SQL

    return f"""
WITH e AS (SELECT *, try_cast(substr(last_update_datetime, 1, 19) AS TIMESTAMP) AS event_time FROM order_events),
times AS (SELECT app_order_id, min(event_time) AS placed_at, min(event_time) FILTER (WHERE order_status = 'Filled') AS filled_at
          FROM e GROUP BY 1),
o AS (SELECT TRY_CAST(nullif(regexp_extract(c.order_unique_identifier, '^([0-9]+)_', 1), '') AS BIGINT) AS strategy_id,
             c.order_side, c.exchange_instrument_id, t.placed_at, c.order_status = 'Filled' AS filled, c.cumulative_quantity AS q,
             try_cast(nullif(trim(replace(c.order_average_traded_price, ',', '')), '') AS DECIMAL(12,2)) AS avg_price,
             date_diff('second', t.placed_at, t.filled_at) AS wait
      FROM ({CURRENT_STATE_SQL}) c JOIN times t ON c.app_order_id = t.app_order_id),
k AS (SELECT exchange_instrument_id, exchange_time, arg_max(coalesce(price, -1), (msg_id, pos)) AS price
      FROM ({QUOTE_PARSE_SQL}) WHERE message_code = 1501 AND exchange_segment = 2 AND exchange_time IS NOT NULL GROUP BY 1, 2),
p AS (SELECT o.*, CASE WHEN CAST(k.exchange_time AS DATE) = CAST(o.placed_at AS DATE) AND k.price > 0 THEN k.price END AS arrival
      FROM o ASOF LEFT JOIN k ON o.exchange_instrument_id = k.exchange_instrument_id AND o.placed_at >= k.exchange_time),
s AS (SELECT strategy_id, order_side, count(*) AS orders, count(*) FILTER (WHERE filled) AS filled,
             count(*) FILTER (WHERE filled AND avg_price IS NOT NULL AND arrival IS NOT NULL) AS priced,
             coalesce(sum(arrival * q) FILTER (WHERE filled AND avg_price IS NOT NULL), 0) AS traded_value,
             coalesce(sum((avg_price - arrival) * q * CASE order_side WHEN 'BUY' THEN 1 ELSE -1 END) FILTER (WHERE filled), 0) AS cost,
             sum(wait) FILTER (WHERE filled) AS waited, count(wait) FILTER (WHERE filled) AS waits
      FROM p GROUP BY 1, 2)
SELECT strategy_id, order_side, orders, filled, priced, CAST(traded_value AS DECIMAL(24,2)), CAST(cost AS DECIMAL(24,2)),
       CASE WHEN traded_value <> 0 THEN CAST(round(CAST(cost AS DOUBLE) / CAST(traded_value AS DOUBLE) * 10000, 2) AS DECIMAL(18,2)) END AS cost_bps,
       CASE WHEN waits > 0 THEN CAST(round(CAST(waited AS DOUBLE) / waits, 2) AS DECIMAL(18,2)) END AS fill_seconds
FROM s
"""


EXECUTION_COST_REPORT_SQL = _execution_cost_sql()
