"""Monthly client statements: what was bought and sold live, and the fees of subscribed strategies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.operators.positions import ledger

AMOUNT = "decimal(22,1)"
FEES = "decimal(22,2)"


def client_fills(positions: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Live fills with the client whose order they fill, and live fills whose order is unknown.

    A fill stored twice (same order and side) counts once. An order logged under several clients
    belongs to the least of them.
    """
    live = ledger(positions.filter(F.trim("deployment_type") == "LIVE"))
    owners = events.groupBy(F.col("app_order_id").alias("order_id")).agg(F.min("client_id").alias("client_id"))
    return live.join(owners, "order_id"), live.join(owners, "order_id", "left_anti")


def monthly_fills(fills: DataFrame) -> DataFrame:
    """(client_id, month, fills, bought, sold) of :func:`client_fills`."""
    def side(txn: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("txn_type") == txn, F.col("amount"))), F.lit(0)).cast(AMOUNT)

    return fills.groupBy("client_id", F.trunc("entry_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("fills"), side("B").alias("bought"), side("S").alias("sold")
    )


def monthly_fees(subscribers: DataFrame, strategies: DataFrame, first, last) -> DataFrame:
    """(client_id, month, fees) for each month from ``first`` to ``last`` that a client subscribes to a strategy in.

    An active subscription counts in every month that it touches; one that ends before it starts
    never does. A strategy counts once a month, however often it is subscribed to, and is free
    where ``strategies`` lacks it or its price. Without a range (nulls) there are no months.
    """
    first, last = (F.lit(x).cast("date") for x in (first, last))
    valid = (F.col("is_active") == "Y") & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
    start = F.greatest(F.trunc("start_date", "month"), first)
    end = F.least(F.trunc(F.coalesce("end_date", last), "month"), last)
    months = subscribers.filter(valid).withColumns({"_from": start, "_to": end}).filter(last.isNotNull() & (F.col("_from") <= F.col("_to")))
    taken = months.select(
        F.concat(F.lit("FC"), F.col("customer_id").cast("string")).alias("client_id"), "strategy_id",
        F.explode(F.sequence("_from", "_to", F.expr("interval 1 month"))).alias("month"),
    ).distinct()
    prices = strategies.groupBy(F.col("id").alias("strategy_id")).agg(F.max("price_per_month").alias("_price"))
    fee = F.coalesce(F.sum("_price"), F.lit(0)).cast(FEES)
    return taken.join(prices, "strategy_id", "left").groupBy("client_id", "month").agg(fee.alias("fees"))


def client_statement(fills: DataFrame, fees: DataFrame) -> DataFrame:
    """One row per client and month with a fill or a subscription; net is sold less bought less fees."""
    both = fills.join(fees, ["client_id", "month"], "full_outer")
    zero = {"fills": "bigint", "bought": AMOUNT, "sold": AMOUNT, "fees": FEES}
    both = both.select("client_id", "month", *[F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in zero.items()])
    return both.withColumn("net", (F.col("sold") - F.col("bought") - F.col("fees")).cast("decimal(24,2)"))


# DuckDB statement of the statement, over views named after the tables.
CLIENT_STATEMENT_SQL = """
WITH live AS (SELECT * FROM positions WHERE trim(deployment_type) = 'LIVE'),
once AS (SELECT * FROM live WHERE order_id IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY order_id, trim(txn_type) ORDER BY id) = 1),
owned AS (SELECT o.*, e.client_id, CAST(date_trunc('month', entry_date) AS DATE) AS month
          FROM once o JOIN (SELECT app_order_id, min(client_id) AS client_id FROM order_events GROUP BY 1) e
            ON o.order_id = e.app_order_id),
f AS (SELECT client_id, month, count(*) AS fills, sum(amount) FILTER (WHERE trim(txn_type) = 'B') AS bought,
             sum(amount) FILTER (WHERE trim(txn_type) = 'S') AS sold
      FROM owned GROUP BY 1, 2),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM owned),
taken AS (SELECT DISTINCT 'FC' || s.customer_id AS client_id, m.month, s.strategy_id
          FROM subscribers s JOIN months m
            ON s.is_active = 'Y' AND s.start_date <= last_day(m.month)
           AND (s.end_date IS NULL OR (s.end_date >= m.month AND s.end_date >= s.start_date))),
g AS (SELECT client_id, month, coalesce(sum(price_per_month), 0) AS fees
      FROM taken LEFT JOIN strategies ON strategy_id = strategies.id GROUP BY 1, 2)
SELECT client_id, month, coalesce(fills, 0) AS fills, CAST(coalesce(bought, 0) AS DECIMAL(22,1)) AS bought,
       CAST(coalesce(sold, 0) AS DECIMAL(22,1)) AS sold, CAST(coalesce(fees, 0) AS DECIMAL(22,2)) AS fees,
       CAST(coalesce(sold, 0) - coalesce(bought, 0) - coalesce(fees, 0) AS DECIMAL(24,2)) AS net
FROM f FULL JOIN g USING (client_id, month)
"""
