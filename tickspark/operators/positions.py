"""Fills-ledger operators: day-wise and net positions, square-off, conversion, run P&L.

The ledger stores text blank-padded to fixed width and sometimes inserts a
fill twice under a new id; :func:`ledger` trims text and counts a fill (same
non-null order_id and txn_type) once, keeping the lowest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT_COLUMNS = [
    "exchange", "instrument", "underlying", "expiry", "instrument_type", "option_type", "txn_type",
    "condition_type", "product_type", "deployment_type",
]
POSITION_KEY = ["strategy_id", "broker_id", "instrument", "product_type"]
AMOUNT = "decimal(22,1)"


def trimmed(positions: DataFrame) -> DataFrame:
    return positions.select(*[F.trim(c).alias(c) if c in TEXT_COLUMNS else F.col(c) for c in positions.columns])


def ledger(positions: DataFrame) -> DataFrame:
    """Trimmed ledger, one row per fill: repeats of (order_id, txn_type) keep the lowest id."""
    t = trimmed(positions)
    paper = t.filter(F.col("order_id").isNull())
    live = t.filter(F.col("order_id").isNotNull())
    cols = [c for c in t.columns if c not in ("order_id", "txn_type")]
    once = live.groupBy("order_id", "txn_type").agg(F.min_by(F.struct(*cols), "id").alias("_r"))
    once = once.select("order_id", "txn_type", "_r.*").select(*t.columns)
    return paper.unionByName(once)


def _side_sum(side: str, value: str, dtype: str) -> F.Column:
    return F.coalesce(F.sum(F.when(F.col("txn_type") == side, F.col(value))), F.lit(0)).cast(dtype)


def positions_daywise(positions: DataFrame) -> DataFrame:
    """Bought and sold quantity and amount per strategy, broker, instrument, product and day."""
    led = ledger(positions)
    out = led.groupBy(*POSITION_KEY, F.to_date("entry_date").alias("day")).agg(
        _side_sum("B", "quantity", "bigint").alias("buy_qty"),
        _side_sum("B", "amount", AMOUNT).alias("buy_amount"),
        _side_sum("S", "quantity", "bigint").alias("sell_qty"),
        _side_sum("S", "amount", AMOUNT).alias("sell_amount"),
    )
    return out.withColumn("net_qty", F.col("buy_qty") - F.col("sell_qty"))


def positions_netwise(positions: DataFrame, as_of="2024-03-28") -> DataFrame:
    """Net open quantity and realised cash (sold minus bought amount) up to the end of ``as_of``."""
    led = ledger(positions)
    end = F.date_add(F.lit(as_of).cast("date"), 1).cast("timestamp_ntz")
    out = led.filter(F.col("entry_date") < end).groupBy(*POSITION_KEY).agg(
        _side_sum("B", "quantity", "bigint").alias("_bq"),
        _side_sum("S", "quantity", "bigint").alias("_sq"),
        _side_sum("B", "amount", AMOUNT).alias("_ba"),
        _side_sum("S", "amount", AMOUNT).alias("_sa"),
    )
    return out.select(
        *POSITION_KEY,
        (F.col("_bq") - F.col("_sq")).alias("net_qty"),
        (F.col("_sa") - F.col("_ba")).cast(AMOUNT).alias("cash"),
    )


def squareoff_quantities(net: DataFrame, requests: DataFrame) -> DataFrame:
    """Orders that square off each requested open position, by percentage or exact quantity.

    ``net`` is day-wise (:func:`positions_daywise`, pass requests with ``day``)
    or net-wise (:func:`positions_netwise`) positions. ``requests`` has the
    position key and ``percent`` and/or ``quantity``: an exact quantity wins,
    else floor(|net| * percent / 100). Either is capped at |net|, on the
    opposite side; zero quantities are dropped.
    """
    key = POSITION_KEY + (["day"] if "day" in requests.columns and "day" in net.columns else [])
    j = net.filter(F.col("net_qty") != 0).join(requests, key)
    absq = F.abs(F.col("net_qty"))
    by_percent = F.floor(absq * F.col("percent") / F.lit(100)) if "percent" in requests.columns else F.lit(None)
    wanted = F.coalesce(F.col("quantity"), by_percent) if "quantity" in requests.columns else by_percent
    qty = F.least(wanted.cast("bigint"), absq)
    out = j.select(
        *key,
        F.when(F.col("net_qty") > 0, F.lit("SELL")).otherwise(F.lit("BUY")).alias("side"),
        qty.alias("qty"),
    )
    return out.filter(F.col("qty") != 0)


def position_convert(net: DataFrame, requests: DataFrame) -> DataFrame:
    """Net positions after moving quantity between products (e.g. MIS to NRML).

    ``requests`` holds (strategy_id, broker_id, instrument, from_product,
    to_product, qty). Each request becomes two signed rows added to the net
    positions, so totals per instrument are unchanged; cash is untouched.
    """
    key = ["strategy_id", "broker_id", "instrument"]
    moves = requests.select(
        *key,
        F.inline(
            F.array(
                F.struct(F.col("from_product").alias("product_type"), (-F.col("qty")).cast("bigint").alias("delta")),
                F.struct(F.col("to_product").alias("product_type"), F.col("qty").cast("bigint").alias("delta")),
            )
        ),
    )
    base = net.select(*key, "product_type", F.col("net_qty").cast("bigint").alias("delta"))
    return base.unionByName(moves).groupBy(*key, "product_type").agg(F.sum("delta").alias("net_qty"))


def holdings(positions: DataFrame, as_of="2024-03-28") -> DataFrame:
    """Cash-segment positions held: net-wise positions on NSECM with a positive quantity."""
    cash = positions.filter(F.trim("exchange") == "NSECM")
    return positions_netwise(cash, as_of).filter(F.col("net_qty") > 0)


def run_pnl(positions: DataFrame) -> DataFrame:
    """Sold minus bought amount per strategy run, live and paper apart."""
    led = ledger(positions)
    return led.groupBy("strategy_id", "run_counter", "deployment_type").agg(
        (_side_sum("S", "amount", AMOUNT) - _side_sum("B", "amount", AMOUNT)).cast(AMOUNT).alias("pnl"),
        F.count(F.lit(1)).alias("fills"),
        F.min("entry_date").alias("first_fill"),
    )


def entry_settings(positions: DataFrame, params: DataFrame, further: tuple[str, ...] = ()) -> DataFrame:
    """Priced entry fills with ``stop`` and ``target_level`` from their strategy's percent settings, and its ``further`` ones.

    A sell's stop is above the price and its target below; a buy's the reverse.
    The settings are the strategy's parameter row with the lowest id.
    """
    entries = trimmed(positions).filter((F.col("condition_type") == "ENTRY") & F.col("traded_price").isNotNull())
    settings = params.groupBy("strategy_id").agg(
        F.min_by(F.struct("stop_loss", "target", *further), "id").alias("_s")
    )
    sign = F.when(F.col("txn_type") == "S", F.lit(1)).otherwise(F.lit(-1))
    price = F.col("traded_price")
    stop = price * (F.lit(1) + sign * F.col("_s.stop_loss") / F.lit(100))
    target = price * (F.lit(1) - sign * F.col("_s.target") / F.lit(100))
    return entries.join(settings, "strategy_id").select(
        *positions.columns,
        F.round(stop, 2).cast("decimal(12,2)").alias("stop"),
        F.round(target, 2).cast("decimal(12,2)").alias("target_level"),
        *[F.col(f"_s.{c}").alias(c) for c in further],
    )


def stop_levels(positions: DataFrame, params: DataFrame) -> DataFrame:
    """Stop-loss and target price of each entry fill (see :func:`entry_settings`)."""
    return entry_settings(positions, params).select("id", "traded_price", "txn_type", "stop", "target_level")


def latest_price_before(ticks: DataFrame, cutoff, segment: int = 2) -> DataFrame:
    """Per instrument, the latest priced tick at or before ``cutoff`` (ties: greatest msg_id, pos)."""
    t = ticks.filter(
        (F.col("exchange_segment") == segment)
        & F.col("price").isNotNull()
        & (F.col("exchange_time") <= F.lit(cutoff).cast("timestamp_ntz"))
    )
    return t.groupBy("exchange_instrument_id").agg(
        F.max_by("price", F.struct("exchange_time", "msg_id", "pos")).alias("ltp")
    )


def position_mtm(net: DataFrame, ids: DataFrame, ticks: DataFrame, cutoff) -> DataFrame:
    """Net positions marked at the last traded price at ``cutoff``: cash + net_qty * ltp.

    ``ids`` maps ``symbol`` to ``exchange_instrument_id`` (-1 when unknown).
    """
    prices = latest_price_before(ticks, cutoff)
    j = net.join(ids, net["instrument"] == ids["symbol"], "left").join(
        prices, "exchange_instrument_id", "left"
    )
    mtm = (F.col("cash") + F.col("net_qty").cast("decimal(20,0)") * F.col("ltp")).cast("decimal(24,2)")
    return j.select(*POSITION_KEY, "net_qty", "ltp", F.when(F.col("ltp").isNotNull(), mtm).alias("mtm"))


def fill_reconciliation(positions: DataFrame, book: DataFrame) -> DataFrame:
    """Every live ledger fill checked against the order book: price, quantity and status.

    ``book`` is :func:`tickspark.operators.orders.order_book`. Double inserts are
    checked each on their own.
    """
    live = trimmed(positions).filter((F.col("deployment_type") == "LIVE") & F.col("order_id").isNotNull())
    b = book.select(
        F.col("app_order_id").alias("_oid"), "order_status", "cumulative_quantity", "average_price"
    )
    j = live.join(b, live["order_id"] == b["_oid"], "left")
    status = (
        F.when(F.col("_oid").isNull(), F.lit("order_missing"))
        .when(F.col("order_status") != "Filled", F.lit("not_filled"))
        .when(~F.col("quantity").eqNullSafe(F.col("cumulative_quantity")), F.lit("qty_mismatch"))
        .when(
            F.col("traded_price").isNull()
            | F.col("average_price").isNull()
            | (F.col("traded_price") != F.col("average_price")),
            F.lit("price_mismatch"),
        )
        .otherwise(F.lit("match"))
    )
    return j.select("id", "order_id", "traded_price", F.col("average_price").alias("order_price"), status.alias("status"))



# DuckDB statements of what these queries return, over views named after the tables.
LEDGER_SQL = """
WITH t AS (
  SELECT id, strategy_id, broker_id, order_id, trim(instrument) AS instrument, trim(txn_type) AS txn_type,
         trim(product_type) AS product_type, trim(deployment_type) AS deployment_type, quantity, amount,
         entry_date, run_counter
  FROM positions)
SELECT * FROM t WHERE order_id IS NULL
UNION ALL
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, txn_type ORDER BY id) AS rn
               FROM t WHERE order_id IS NOT NULL) WHERE rn = 1
"""

POSITIONS_DAYWISE_SQL = f"""
WITH ledger AS ({LEDGER_SQL.replace('SELECT * FROM (SELECT *', 'SELECT * EXCLUDE (rn) FROM (SELECT *')})
SELECT strategy_id, broker_id, instrument, product_type, CAST(entry_date AS DATE) AS day,
       CAST(coalesce(sum(quantity) FILTER (WHERE txn_type = 'B'), 0) AS BIGINT) AS buy_qty,
       CAST(coalesce(sum(amount) FILTER (WHERE txn_type = 'B'), 0) AS DECIMAL(22,1)) AS buy_amount,
       CAST(coalesce(sum(quantity) FILTER (WHERE txn_type = 'S'), 0) AS BIGINT) AS sell_qty,
       CAST(coalesce(sum(amount) FILTER (WHERE txn_type = 'S'), 0) AS DECIMAL(22,1)) AS sell_amount,
       CAST(coalesce(sum(quantity) FILTER (WHERE txn_type = 'B'), 0)
            - coalesce(sum(quantity) FILTER (WHERE txn_type = 'S'), 0) AS BIGINT) AS net_qty
FROM ledger GROUP BY 1, 2, 3, 4, 5
"""

POSITIONS_NETWISE_SQL = f"""
WITH ledger AS ({LEDGER_SQL.replace('SELECT * FROM (SELECT *', 'SELECT * EXCLUDE (rn) FROM (SELECT *')})
SELECT strategy_id, broker_id, instrument, product_type,
       CAST(coalesce(sum(quantity) FILTER (WHERE txn_type = 'B'), 0)
            - coalesce(sum(quantity) FILTER (WHERE txn_type = 'S'), 0) AS BIGINT) AS net_qty,
       CAST(coalesce(sum(amount) FILTER (WHERE txn_type = 'S'), 0)
            - coalesce(sum(amount) FILTER (WHERE txn_type = 'B'), 0) AS DECIMAL(22,1)) AS cash
FROM ledger WHERE entry_date < TIMESTAMP '2024-03-29 00:00:00'
GROUP BY 1, 2, 3, 4
"""

RUN_PNL_SQL = f"""
WITH ledger AS ({LEDGER_SQL.replace('SELECT * FROM (SELECT *', 'SELECT * EXCLUDE (rn) FROM (SELECT *')})
SELECT strategy_id, run_counter, deployment_type,
       CAST(coalesce(sum(amount) FILTER (WHERE txn_type = 'S'), 0)
            - coalesce(sum(amount) FILTER (WHERE txn_type = 'B'), 0) AS DECIMAL(22,1)) AS pnl,
       count(*) AS fills, min(entry_date) AS first_fill
FROM ledger GROUP BY 1, 2, 3
"""

STOP_LEVELS_SQL = """
WITH s AS (SELECT strategy_id, arg_min(stop_loss, id) AS sl, arg_min(target, id) AS tg FROM strategy_params GROUP BY 1)
SELECT p.id, p.traded_price, trim(p.txn_type) AS txn_type,
       CAST(round(p.traded_price * (1 + CASE WHEN trim(p.txn_type) = 'S' THEN 1 ELSE -1 END * s.sl * 0.01), 2) AS DECIMAL(12,2)) AS stop,
       CAST(round(p.traded_price * (1 - CASE WHEN trim(p.txn_type) = 'S' THEN 1 ELSE -1 END * s.tg * 0.01), 2) AS DECIMAL(12,2)) AS target_level
FROM positions p JOIN s ON p.strategy_id = s.strategy_id
WHERE trim(p.condition_type) = 'ENTRY' AND p.traded_price IS NOT NULL
"""


def position_mtm_sql() -> str:
    """DuckDB statement of the positions marked to market at 2024-03-28 15:30."""
    from tickspark.operators.instruments import FO_LOOKUP_SQL
    from tickspark.sources.quotes import QUOTE_PARSE_SQL

    return f"""
WITH net AS ({POSITIONS_NETWISE_SQL}),
ids AS ({FO_LOOKUP_SQL}),
px AS (SELECT exchange_instrument_id, arg_max(price, (exchange_time, msg_id, pos)) AS ltp
       FROM ({QUOTE_PARSE_SQL})
       WHERE exchange_segment = 2 AND price IS NOT NULL AND exchange_time <= TIMESTAMP '2024-03-28 15:30:00'
       GROUP BY 1)
SELECT n.strategy_id, n.broker_id, n.instrument, n.product_type, n.net_qty, p.ltp,
       CAST(n.cash + n.net_qty * p.ltp AS DECIMAL(24,2)) AS mtm
FROM net n LEFT JOIN ids i ON n.instrument = i.symbol LEFT JOIN px p ON i.exchange_instrument_id = p.exchange_instrument_id
"""


def fill_reconciliation_sql() -> str:
    """DuckDB statement of the live fills checked against the order book."""
    from tickspark.operators.orders import ORDER_BOOK_SQL

    return f"""
WITH book AS ({ORDER_BOOK_SQL})
SELECT p.id, p.order_id, p.traded_price, b.average_price AS order_price,
       CASE WHEN b.app_order_id IS NULL THEN 'order_missing'
            WHEN b.order_status <> 'Filled' THEN 'not_filled'
            WHEN p.quantity IS DISTINCT FROM b.cumulative_quantity THEN 'qty_mismatch'
            WHEN p.traded_price IS NULL OR b.average_price IS NULL OR p.traded_price <> b.average_price
              THEN 'price_mismatch'
            ELSE 'match' END AS status
FROM positions p LEFT JOIN book b ON p.order_id = b.app_order_id
WHERE trim(p.deployment_type) = 'LIVE' AND p.order_id IS NOT NULL
"""


HOLDINGS_SQL = POSITIONS_NETWISE_SQL.replace(
    "FROM ledger WHERE entry_date", "FROM ledger WHERE trim(exchange) = 'NSECM' AND entry_date"
).replace("trim(instrument) AS instrument,", "trim(instrument) AS instrument, exchange,")
HOLDINGS_SQL = f"SELECT * FROM ({HOLDINGS_SQL}) WHERE net_qty > 0"


POSITION_MTM_SQL = position_mtm_sql()
FILL_RECONCILIATION_SQL = fill_reconciliation_sql()
