"""Streaming quote jobs: live one-minute candles and the subscription-filtered tick stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickspark.sources.quotes import stream_rows
from tickspark.streaming.runner import merge_updates, run_updates, watermark_passed

CANDLE_COLUMNS = ["exchange_instrument_id", "window_start", "open", "high", "low", "close", "ticks"]
CANDLE_KEY = ["exchange_instrument_id", "window_start"]
CANDLE_DDL = (
    "exchange_instrument_id bigint, window_start timestamp_ntz, open decimal(12,2), high decimal(12,2), "
    "low decimal(12,2), close decimal(12,2), ticks bigint"
)


def stream_ticks(quote_log_stream: DataFrame, delay: str = "10 minutes", event_time: str = "exchange_time") -> DataFrame:
    """Decoded ticks of a quote-log stream, watermarked on ``event_time`` (column ``_et``).

    A response logged twice (same msg_id) yields identical ticks, so copies are
    dropped on (msg_id, pos, event time); the same watermark bounds that
    state and the later event-time windows. The log arrives in the order of
    ``received_at``: with that event time no tick is late, however old its exchange time.
    """
    ticks = stream_rows(quote_log_stream).withColumn("_et", F.col(event_time).cast("timestamp"))
    return ticks.withWatermark("_et", delay).dropDuplicates(["msg_id", "pos", "_et"])


def candles(ticks: DataFrame, seconds: int = 60, delay: str = "10 minutes") -> DataFrame:
    """One-minute (``seconds``) OHLC per instrument on exchange time.

    On a stream from :func:`stream_ticks` ticks behind the watermark are dropped
    and append mode emits a window once the watermark passes its end; on a
    batch DataFrame of ticks this is the batch twin.
    """
    if "_et" not in ticks.columns:
        ticks = ticks.withColumn("_et", F.col("exchange_time").cast("timestamp"))
    t = ticks.filter(F.col("message_code").isin(1501, 1504) & F.col("price").isNotNull())
    first_key = F.struct("_et", "msg_id", "pos")
    agg = t.groupBy("exchange_instrument_id", F.window("_et", f"{seconds} seconds").alias("_w")).agg(
        F.min_by("price", first_key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", first_key).alias("close"),
        F.count(F.lit(1)).alias("ticks"),
    )
    return agg.select(
        "exchange_instrument_id",
        F.col("_w.start").cast("timestamp_ntz").alias("window_start"),
        "open", "high", "low", "close", "ticks",
    )


def run_candles(ticks: DataFrame, folder: str, seconds: int = 60) -> DataFrame:
    """Run the candles of a tick stream into ``folder``; returns finished and still open ones.

    Candles whose window the watermark has passed are final and are appended once, by day; a later
    run reads only the open ones again.
    """
    spark = ticks.sparkSession
    _, watermark = run_updates(candles(ticks, seconds), folder, "stream_ohlc")
    ended = watermark_passed(watermark, F.col("window_start") + F.make_dt_interval(secs=F.lit(seconds)))
    return merge_updates(spark, folder, CANDLE_DDL, CANDLE_KEY, F.to_date("window_start"), ended).select(*CANDLE_COLUMNS)


def subscribed_spans(actions: DataFrame) -> DataFrame:
    """One row per (segment, instrument) with ``spans``, the [start, end) times when its latest action is 'subscribe'.

    Actions by any client count; those at one instant resolve to the greatest action_id. Only
    changes between the two actions bound a span, so repeated subscriptions add nothing. The last
    span may be open (null end).
    """
    key = ["exchange_segment", "exchange_instrument_id"]
    per_instant = actions.groupBy(*key, "action_ts").agg((F.max_by("action", "action_id") == "subscribe").alias("_on"))
    w = Window.partitionBy(*key).orderBy("action_ts")
    changes = per_instant.withColumn("_before", F.lag("_on").over(w)).filter(~F.col("_on").eqNullSafe(F.col("_before")))
    spans = changes.withColumn("_end", F.lead("action_ts").over(w)).filter("_on")
    span = F.struct(F.col("action_ts").alias("start"), F.col("_end").alias("end"))
    return spans.groupBy(*key).agg(F.sort_array(F.collect_list(span)).alias("spans"))


def subscribed_ticks(ticks: DataFrame, spans: DataFrame) -> DataFrame:
    """Ticks within a span of their instrument (see :func:`subscribed_spans`), stream or batch.

    One join with one row per instrument, so the ticks are decoded and matched once.
    """
    time = F.col("exchange_time")
    inside = F.exists("spans", lambda s: (s["start"] <= time) & (s["end"].isNull() | (time < s["end"])))
    kept = ticks.join(spans, ["exchange_segment", "exchange_instrument_id"]).filter(inside)
    return kept.select("msg_id", "pos", "received_at", "message_code", "exchange_segment", "exchange_instrument_id", "price",
                       "exchange_time")


# DuckDB statements of what a full replay returns (no tick arrives behind the watermark),
# over views named after the tables.
def stream_ohlc_sql() -> str:
    from tickspark.sources.quotes import QUOTE_PARSE_SQL

    return f"""
SELECT exchange_instrument_id, date_trunc('minute', exchange_time) AS window_start,
       arg_min(price, (exchange_time, msg_id, pos)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (exchange_time, msg_id, pos)) AS close, count(*) AS ticks
FROM ({QUOTE_PARSE_SQL})
WHERE message_code IN (1501, 1504) AND price IS NOT NULL AND exchange_time IS NOT NULL
GROUP BY 1, 2
"""


def stream_subscribed_quotes_sql() -> str:
    from tickspark.sources.quotes import QUOTE_PARSE_SQL

    return f"""
WITH a AS (SELECT exchange_segment, exchange_instrument_id, action_ts, arg_max(action, action_id) AS action
           FROM subscription_actions GROUP BY 1, 2, 3),
t AS ({QUOTE_PARSE_SQL})
SELECT t.msg_id, t.pos, t.received_at, t.message_code, t.exchange_segment, t.exchange_instrument_id, t.price,
       t.exchange_time
FROM t ASOF JOIN a ON t.exchange_segment = a.exchange_segment AND t.exchange_instrument_id = a.exchange_instrument_id
  AND t.exchange_time >= a.action_ts
WHERE a.action = 'subscribe'
"""


STREAM_OHLC_SQL = stream_ohlc_sql()
STREAM_SUBSCRIBED_QUOTES_SQL = stream_subscribed_quotes_sql()
