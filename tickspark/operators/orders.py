"""Order-log operators: current state, state history, fills, timeouts and tickets.

The order log is a sequence of broker order-book polls; each state of an order
is seen by one to three polls that differ only in ``event_id`` and ``polled_at``.
Event time is the first 19 characters of ``last_update_datetime`` (seconds,
zoneless); ties are broken by ``polled_at`` then ``event_id``. Per-order picks
use ``max_by`` / ``min_by`` aggregates, which combine partially before the
shuffle, so an order with very many polls does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickspark.functions.text import iso_seconds, money_text
from tickspark.operators.asof import asof_join

TERMINAL = ["Filled", "Cancelled", "Rejected"]
DEFAULT_TIMEOUT_SECONDS = 27.5  # 11 polls 2.5 s apart before the strategy cancels


def with_event_time(events: DataFrame) -> DataFrame:
    return events.withColumn("event_time", iso_seconds("last_update_datetime"))


def _order_key() -> F.Column:
    return F.struct(F.col("event_time"), F.col("polled_at"), F.col("event_id"))


def current_state(events: DataFrame) -> DataFrame:
    """Latest event of every order, with its event time and average price."""
    ev = with_event_time(events)
    cols = [c for c in ev.columns if c != "app_order_id"]
    latest = ev.groupBy("app_order_id").agg(F.max_by(F.struct(*cols), _order_key()).alias("_e"))
    return latest.select("app_order_id", "_e.*").withColumn(
        "average_price", money_text("order_average_traded_price")
    )


def order_book(events: DataFrame) -> DataFrame:
    """Current status, filled quantity and average price of every order."""
    cur = current_state(events)
    return cur.select(
        "app_order_id",
        "exchange_instrument_id",
        "order_side",
        "order_quantity",
        "order_status",
        "cumulative_quantity",
        "average_price",
        F.col("event_time").alias("last_update"),
    )


def order_history(events: DataFrame, bucket: str = "hour") -> DataFrame:
    """Each order's distinct state changes in order; repeated polls of one state collapse.

    Consecutive events with the same status and filled quantity form one change.
    Events are compared with their predecessor inside (order, time bucket)
    partitions; the first event of a bucket takes the last state of the
    previous bucket from a per-bucket summary, and changes are numbered with
    per-bucket offsets. An order with a great many polls is thus spread over
    many tasks, and the windows over buckets hold one row per bucket.
    """
    ev = with_event_time(events).withColumn("_b", F.date_trunc(bucket, "event_time"))
    order = [F.col("event_time").asc_nulls_first(), F.col("polled_at").asc(), F.col("event_id").asc()]
    state = F.struct(F.col("order_status").alias("s"), F.col("cumulative_quantity").alias("q"))
    ev = ev.withColumn("_state", state)
    in_bucket = Window.partitionBy("app_order_id", "_b").orderBy(*order)
    ev = ev.withColumn("_prev_in", F.lag("_state").over(in_bucket))

    last = ev.groupBy("app_order_id", "_b").agg(F.max_by("_state", _order_key()).alias("_last"))
    before = Window.partitionBy("app_order_id").orderBy(F.col("_b").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = last.withColumn("_carry", F.last("_last", ignorenulls=True).over(before)).select(
        F.col("app_order_id").alias("_co"), F.col("_b").alias("_cb"), "_carry"
    )
    ev = ev.join(carry, (ev["app_order_id"] == carry["_co"]) & ev["_b"].eqNullSafe(carry["_cb"])).drop("_co", "_cb")
    prev = F.coalesce(F.col("_prev_in"), F.col("_carry"))
    changes = ev.withColumn("_prev", prev).filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("_state")))

    counts = changes.groupBy("app_order_id", "_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).select(
        F.col("app_order_id").alias("_co"), F.col("_b").alias("_cb"), "_off"
    )
    numbered = changes.withColumn("_rn", F.row_number().over(in_bucket))
    numbered = numbered.join(
        offsets, (numbered["app_order_id"] == offsets["_co"]) & numbered["_b"].eqNullSafe(offsets["_cb"])
    )
    return numbered.select(
        "app_order_id",
        (F.col("_off") + F.col("_rn")).cast("int").alias("seq"),
        "order_status",
        F.col("_prev.s").alias("previous_status"),
        F.col("event_time").alias("changed_at"),
        "cumulative_quantity",
    )


def trade_book(events: DataFrame, day="2024-02-05") -> DataFrame:
    """Orders whose current state is Filled or PartiallyFilled with its event time on ``day``."""
    cur = current_state(events)
    kept = cur.filter(
        F.col("order_status").isin("Filled", "PartiallyFilled")
        & (F.to_date("event_time") == F.lit(day).cast("date"))
    )
    return kept.select(
        "app_order_id",
        "client_id",
        "exchange_instrument_id",
        "order_side",
        "order_status",
        F.col("cumulative_quantity").alias("traded_quantity"),
        "average_price",
        F.col("event_time").alias("last_update"),
    )


def _plus_seconds(ts, seconds: float) -> F.Column:
    return F.col(ts) + F.make_dt_interval(secs=F.lit(seconds).cast("decimal(18,6)"))


def stale_orders(events: DataFrame, timeout: float = DEFAULT_TIMEOUT_SECONDS, as_of=None) -> DataFrame:
    """Orders still without a Filled, Cancelled or Rejected event when the polling budget ran out.

    ``as_of`` defaults to the greatest event time of the log. Reports each stale
    order's status at placement + timeout.
    """
    ev = with_event_time(events)
    if as_of is None:
        as_of = ev.agg(F.max("event_time").cast("string")).first()[0]
    as_of_col = F.lit(str(as_of)).cast("timestamp_ntz")
    placed = ev.groupBy("app_order_id").agg(F.min("event_time").alias("placed_at"))
    joined = ev.join(placed, "app_order_id").withColumn("_deadline", _plus_seconds("placed_at", timeout))
    in_budget = F.col("event_time") <= F.col("_deadline")
    per_order = joined.groupBy("app_order_id", "placed_at", "_deadline").agg(
        F.max(F.when(in_budget & F.col("order_status").isin(TERMINAL), F.lit(1)).otherwise(F.lit(0))).alias("_done"),
        F.max_by("order_status", F.when(in_budget, _order_key())).alias("status_at_timeout"),
    )
    stale = per_order.filter((F.col("_deadline") <= as_of_col) & (F.col("_done") == 0))
    return stale.select("app_order_id", "placed_at", "status_at_timeout")


def order_fills(order_ids: DataFrame, events: DataFrame) -> DataFrame:
    """Traded price and time (to the second) of orders whose current status is Filled, else nulls."""
    cur = current_state(events).select("app_order_id", "order_status", "average_price", "event_time")
    joined = order_ids.join(cur, order_ids["order_id"] == cur["app_order_id"], "left")
    filled = F.col("order_status") == "Filled"
    return joined.select(
        "order_id",
        F.when(filled, F.col("average_price")).alias("traded_price"),
        F.when(filled, F.col("event_time")).alias("traded_at"),  # event times are whole seconds
    )


def order_tickets(intents: DataFrame) -> DataFrame:
    """Order intents (symbol, txn, qty, sl, xseg) as broker order tickets; nothing is sent.

    Segment NSEFO for ``xseg`` 'fo' (any case) else NSECM; MARKET when the stop is
    0 or missing, else StopMarket with that stop price; side upper-cased;
    intraday product (MIS); valid for the day.
    """
    market = F.col("sl").isNull() | (F.col("sl") == 0)
    return intents.select(
        "app_order_id",
        F.when(F.lower("xseg") == "fo", F.lit("NSEFO")).otherwise(F.lit("NSECM")).alias("exchange_segment"),
        F.col("symbol").alias("exchange_instrument_id"),
        F.when(market, F.lit("MARKET")).otherwise(F.lit("StopMarket")).alias("order_type"),
        F.upper("txn").alias("order_side"),
        F.lit("MIS").alias("product_type"),
        F.lit("DAY").alias("time_in_force"),
        F.col("qty").cast("int").alias("quantity"),
        F.when(market, F.lit(0)).otherwise(F.col("sl")).cast("decimal(12,2)").alias("stop_price"),
    )


def order_fill_tracking(events: DataFrame, timeout: float = DEFAULT_TIMEOUT_SECONDS) -> DataFrame:
    """Outcome of every order: filled in time, rejected, cancelled, timed out, or still open.

    One aggregate per order: placement time, the earliest Filled event, whether a
    rejection or cancellation exists, and the latest event time.
    """
    ev = with_event_time(events)
    is_fill = F.col("order_status") == "Filled"
    per = ev.groupBy("app_order_id").agg(
        F.min("event_time").alias("placed_at"),
        F.min_by(
            F.struct(F.col("event_time").alias("t"), F.col("order_average_traded_price").alias("p")),
            F.when(is_fill, _order_key()),
        ).alias("_fill"),
        F.max((F.col("order_status") == "Rejected").cast("int")).alias("_rej"),
        F.max((F.col("order_status") == "Cancelled").cast("int")).alias("_can"),
        F.max("event_time").alias("_last"),
    )
    deadline = _plus_seconds("placed_at", timeout)
    fill_t = F.col("_fill.t")
    in_time = fill_t.isNotNull() & (fill_t <= deadline)
    outcome = (
        F.when(in_time, F.lit("filled"))
        .when(F.col("_rej") == 1, F.lit("rejected"))
        .when(F.col("_can") == 1, F.lit("cancelled"))
        .when((F.col("_last") >= deadline) | fill_t.isNotNull(), F.lit("timed_out"))
        .otherwise(F.lit("open"))
    )
    return per.select(
        "app_order_id",
        "placed_at",
        outcome.alias("outcome"),
        F.when(in_time, money_text(F.col("_fill.p"))).alias("fill_price"),
        F.when(in_time, fill_t).alias("fill_time"),
    )


def order_requests(events: DataFrame) -> DataFrame:
    """Per order: its instrument and request time (the earliest poll)."""
    return events.groupBy("app_order_id").agg(
        F.min_by("exchange_instrument_id", F.struct("polled_at", "event_id")).alias("exchange_instrument_id"),
        F.min("polled_at").alias("request_time"),
    )


def ltp_asof(requests: DataFrame, ticks: DataFrame, default=0, segment: int = 2) -> DataFrame:
    """Last traded price of each request's instrument at or before its time, else ``default``.

    ``ticks`` are decoded quotes with a price; only ``segment`` (2, futures and
    options) is used. Ties at one instant go to the greatest (msg_id, pos).
    """
    t = ticks.filter((F.col("exchange_segment") == segment) & F.col("price").isNotNull())
    joined = asof_join(
        requests,
        t,
        by=["exchange_instrument_id"],
        left_time="request_time",
        right_time="exchange_time",
        values=["price"],
        right_order=["msg_id", "pos"],
    )
    found = F.col("asof").isNotNull()
    return joined.select(
        "app_order_id",
        "exchange_instrument_id",
        "request_time",
        F.when(found, F.col("asof.price")).otherwise(F.lit(default)).cast("decimal(12,2)").alias("ltp"),
        found.alias("found"),
    )


# DuckDB statements of what these queries return, over views named after the tables.
CURRENT_STATE_SQL = """
SELECT * FROM (
  SELECT *, try_cast(substr(last_update_datetime, 1, 19) AS TIMESTAMP) AS event_time,
         row_number() OVER (PARTITION BY app_order_id
                            ORDER BY try_cast(substr(last_update_datetime, 1, 19) AS TIMESTAMP) DESC NULLS LAST,
                                     polled_at DESC, event_id DESC) AS rn
  FROM order_events) WHERE rn = 1
"""

ORDER_BOOK_SQL = f"""
SELECT app_order_id, exchange_instrument_id, order_side, order_quantity, order_status, cumulative_quantity,
       try_cast(nullif(trim(replace(order_average_traded_price, ',', '')), '') AS DECIMAL(12,2)) AS average_price,
       event_time AS last_update
FROM ({CURRENT_STATE_SQL})
"""

TRADE_BOOK_SQL = f"""
SELECT app_order_id, client_id, exchange_instrument_id, order_side, order_status,
       cumulative_quantity AS traded_quantity,
       try_cast(nullif(trim(replace(order_average_traded_price, ',', '')), '') AS DECIMAL(12,2)) AS average_price,
       event_time AS last_update
FROM ({CURRENT_STATE_SQL})
WHERE order_status IN ('Filled', 'PartiallyFilled') AND CAST(event_time AS DATE) = DATE '2024-02-05'
"""

ORDER_FILLS_SQL = f"""
SELECT r.order_id,
       CASE WHEN c.order_status = 'Filled' THEN
         try_cast(nullif(trim(replace(c.order_average_traded_price, ',', '')), '') AS DECIMAL(12,2)) END AS traded_price,
       CASE WHEN c.order_status = 'Filled' THEN date_trunc('second', c.event_time) END AS traded_at
FROM (SELECT DISTINCT order_id FROM positions WHERE order_id IS NOT NULL) r
LEFT JOIN ({CURRENT_STATE_SQL}) c ON r.order_id = c.app_order_id
"""

_LTP_ASOF_TEMPLATE = """
WITH ticks AS (
  SELECT exchange_instrument_id, exchange_time, arg_max(price, (msg_id, pos)) AS price
  FROM ({ticks}) WHERE exchange_segment = 2 AND price IS NOT NULL GROUP BY 1, 2),
requests AS (
  SELECT app_order_id, arg_min(exchange_instrument_id, (polled_at, event_id)) AS exchange_instrument_id,
         min(polled_at) AS request_time
  FROM order_events GROUP BY 1)
SELECT r.app_order_id, r.exchange_instrument_id, r.request_time,
       CAST(coalesce(t.price, 0) AS DECIMAL(12,2)) AS ltp, t.price IS NOT NULL AS found
FROM requests r ASOF LEFT JOIN ticks t
  ON r.exchange_instrument_id = t.exchange_instrument_id AND r.request_time >= t.exchange_time
"""


def ltp_asof_sql() -> str:
    from tickspark.sources.quotes import QUOTE_PARSE_SQL

    return _LTP_ASOF_TEMPLATE.format(ticks=QUOTE_PARSE_SQL)

_EVENTS_SQL = """
SELECT *, try_cast(substr(last_update_datetime, 1, 19) AS TIMESTAMP) AS event_time FROM order_events
"""

ORDER_HISTORY_SQL = f"""
WITH e AS (
  SELECT *, lag(order_status) OVER w AS prev_status, lag(cumulative_quantity) OVER w AS prev_qty,
         row_number() OVER w AS n
  FROM ({_EVENTS_SQL}) WINDOW w AS (PARTITION BY app_order_id ORDER BY event_time NULLS FIRST, polled_at, event_id))
SELECT app_order_id, CAST(row_number() OVER (PARTITION BY app_order_id ORDER BY n) AS INTEGER) AS seq,
       order_status, prev_status AS previous_status, event_time AS changed_at, cumulative_quantity
FROM e
WHERE n = 1 OR order_status IS DISTINCT FROM prev_status OR cumulative_quantity IS DISTINCT FROM prev_qty
"""

STALE_ORDERS_SQL = f"""
WITH e AS ({_EVENTS_SQL}),
p AS (SELECT app_order_id, min(event_time) AS placed_at FROM e GROUP BY 1),
j AS (SELECT e.*, p.placed_at, p.placed_at + INTERVAL 27500 MILLISECOND AS deadline FROM e JOIN p USING (app_order_id))
SELECT app_order_id, placed_at,
       arg_max(order_status, (event_time, polled_at, event_id)) FILTER (WHERE event_time <= deadline) AS status_at_timeout
FROM j
GROUP BY app_order_id, placed_at, deadline
HAVING deadline <= (SELECT max(event_time) FROM e)
   AND count(*) FILTER (WHERE event_time <= deadline AND order_status IN ('Filled', 'Cancelled', 'Rejected')) = 0
"""

ORDER_FILL_TRACKING_SQL = f"""
WITH e AS ({_EVENTS_SQL}),
a AS (
  SELECT app_order_id, min(event_time) AS placed_at,
         arg_min(event_time, (event_time, polled_at, event_id)) FILTER (WHERE order_status = 'Filled') AS fill_time,
         arg_min(order_average_traded_price, (event_time, polled_at, event_id)) FILTER (WHERE order_status = 'Filled') AS fill_text,
         bool_or(order_status = 'Rejected') AS rej, bool_or(order_status = 'Cancelled') AS can, max(event_time) AS last_t
  FROM e GROUP BY 1)
SELECT app_order_id, placed_at,
       CASE WHEN fill_time <= placed_at + INTERVAL 27500 MILLISECOND THEN 'filled'
            WHEN rej THEN 'rejected' WHEN can THEN 'cancelled'
            WHEN last_t >= placed_at + INTERVAL 27500 MILLISECOND OR fill_time IS NOT NULL THEN 'timed_out'
            ELSE 'open' END AS outcome,
       CASE WHEN fill_time <= placed_at + INTERVAL 27500 MILLISECOND
            THEN try_cast(nullif(trim(replace(fill_text, ',', '')), '') AS DECIMAL(12,2)) END AS fill_price,
       CASE WHEN fill_time <= placed_at + INTERVAL 27500 MILLISECOND THEN fill_time END AS fill_time
FROM a
"""


LTP_ASOF_SQL = ltp_asof_sql()
