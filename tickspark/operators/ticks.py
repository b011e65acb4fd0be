"""Tick operators: candles from ticks and the bar-versus-tick close check."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickspark.operators.backtest import collapsed_bars

PRICE = "decimal(12,2)"


def window_start(ts: str, seconds: int, anchor: str = "09:15:00") -> F.Column:
    """Start of the ``seconds``-long window holding ``ts``, aligned so that one starts at ``anchor`` each day.

    Computed from wall-clock fields of the zoneless time (whole seconds suffice for
    whole-second windows), so the session time zone never enters.
    """
    t = F.col(ts)
    h, m, s = (int(x) for x in anchor.split(":"))
    day_anchor = F.to_timestamp_ntz(F.concat(F.to_date(t).cast("string"), F.lit(" " + anchor)))
    secs = F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t) - F.lit(h * 3600 + m * 60 + s)
    k = F.floor(secs / F.lit(seconds))
    return day_anchor + F.make_dt_interval(secs=(k * F.lit(seconds)).cast("decimal(18,6)"))


def ohlc_resample(ticks: DataFrame, start="2024-01-01 09:15:00", end="2024-03-29 00:00:00", seconds: int = 300,
                  anchor: str = "09:15:00") -> DataFrame:
    """Candles per (segment, instrument, window) from priced ticks in [start, end).

    Open is the earliest tick (ties: lowest msg_id, pos), close the latest (ties:
    greatest), high and low the extremes, ticks the count.
    """
    t = ticks.filter(
        F.col("price").isNotNull()
        & (F.col("exchange_time") >= F.lit(start).cast("timestamp_ntz"))
        & (F.col("exchange_time") < F.lit(end).cast("timestamp_ntz"))
    ).withColumn("window_start", window_start("exchange_time", seconds, anchor))
    key = F.struct("exchange_time", "msg_id", "pos")
    return t.groupBy("exchange_segment", "exchange_instrument_id", "window_start").agg(
        F.min_by("price", key).cast(PRICE).alias("open"),
        F.max("price").cast(PRICE).alias("high"),
        F.min("price").cast(PRICE).alias("low"),
        F.max_by("price", key).cast(PRICE).alias("close"),
        F.count(F.lit(1)).alias("ticks"),
    )


def minute_candles(ticks: DataFrame) -> DataFrame:
    """One-minute candles of all priced ticks, each with its price gap and the minutes missing before it.

    ``gap`` is the open less the close of the instrument's previous candle on any date;
    ``missing_minutes`` counts the minutes without a tick since the previous candle of the same
    date. An instrument has at most one candle a minute, so its window follows the calendar.
    """
    candles = ohlc_resample(ticks, "0001-01-01 00:00:00", "9999-12-31 23:59:59", 60)
    before = Window.partitionBy("exchange_segment", "exchange_instrument_id").orderBy("window_start")
    last = F.lag(F.struct("window_start", "close")).over(before)
    c = candles.withColumn("_last", last)

    def minute(t: str) -> F.Column:
        return F.hour(t) * 60 + F.minute(t)

    same_date = F.to_date("window_start") == F.to_date("_last.window_start")
    return c.select(
        *candles.columns, (F.col("open") - F.col("_last.close")).cast(PRICE).alias("gap"),
        F.when(same_date, minute("window_start") - minute("_last.window_start") - 1).cast("int").alias("missing_minutes"),
    )


def bar_tick_reconcile(bars: DataFrame, ticks: DataFrame, names: DataFrame) -> DataFrame:
    """Each bar's close against the last traded price in [datetime, datetime + 60 s).

    ``ticks`` are priced 1501 ticks; ``names`` maps (segment code ``_seg``,
    instrument id ``_id``) to ``instrument_name``. Ticks are reduced to one per
    (name, second) before the join, and each bar is joined to the two minute
    buckets its window can touch, so a bar never meets more than two minutes of ticks.
    """
    t = ticks.filter((F.col("message_code") == 1501) & F.col("price").isNotNull())
    t = t.join(names, (t["exchange_segment"] == names["_seg"]) & (t["exchange_instrument_id"] == names["_id"]))
    per_second = t.groupBy(F.col("instrument_name").alias("name"), "exchange_time").agg(
        F.max_by("price", F.struct("msg_id", "pos")).alias("_p")
    ).withColumn("_minute", F.date_trunc("minute", "exchange_time"))
    b = collapsed_bars(bars).select("name", "datetime", F.col("close").alias("bar_close"))
    first_minute = F.date_trunc("minute", "datetime")
    b = b.withColumn(
        "_minute", F.explode(F.array(first_minute, first_minute + F.make_dt_interval(mins=F.lit(1))))
    )
    j = b.join(per_second, ["name", "_minute"]).filter(
        (F.col("exchange_time") >= F.col("datetime"))
        & (F.col("exchange_time") < F.col("datetime") + F.make_dt_interval(secs=F.lit(60)))
    )
    out = j.groupBy("name", "datetime", "bar_close").agg(F.max_by("_p", "exchange_time").alias("tick_close"))
    return out.select(
        "name", "datetime", F.col("bar_close").cast(PRICE), F.col("tick_close").cast(PRICE),
        (F.col("bar_close") - F.col("tick_close")).cast(PRICE).alias("diff"),
    )


# DuckDB statements of what these queries return, over views named after the tables.
def _priced_ticks_sql() -> str:
    from tickspark.sources.quotes import QUOTE_PARSE_SQL

    return f"SELECT * FROM ({QUOTE_PARSE_SQL}) WHERE price IS NOT NULL"


OHLC_RESAMPLE_SQL = f"""
SELECT exchange_segment, exchange_instrument_id,
       time_bucket(INTERVAL 300 SECOND, exchange_time, TIMESTAMP '2024-01-01 09:15:00') AS window_start,
       arg_min(price, (exchange_time, msg_id, pos)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (exchange_time, msg_id, pos)) AS close, count(*) AS ticks
FROM ({_priced_ticks_sql()})
WHERE exchange_time >= TIMESTAMP '2024-01-01 09:15:00' AND exchange_time < TIMESTAMP '2024-03-29 00:00:00'
GROUP BY 1, 2, 3
"""

_BAR_TICK_RECONCILE_TEMPLATE = f"""
WITH names AS (
  SELECT CASE exchange_segment WHEN 'NSECM' THEN 1 WHEN 'NSEFO' THEN 2 END AS seg, exchange_instrument_id AS id,
         arg_max(description, (snapshot_date, field_count, description)) AS name
  FROM ({{rows}}) WHERE description IS NOT NULL GROUP BY 1, 2),
t AS (
  SELECT n.name, k.exchange_time, k.msg_id, k.pos, k.price
  FROM ({_priced_ticks_sql()}) k JOIN names n ON k.exchange_segment = n.seg AND k.exchange_instrument_id = n.id
  WHERE k.message_code = 1501),
b AS (SELECT name, datetime, max(close) AS bar_close FROM option_bars GROUP BY 1, 2)
SELECT b.name, b.datetime, CAST(b.bar_close AS DECIMAL(12,2)) AS bar_close,
       CAST(arg_max(t.price, (t.exchange_time, t.msg_id, t.pos)) AS DECIMAL(12,2)) AS tick_close,
       CAST(b.bar_close - arg_max(t.price, (t.exchange_time, t.msg_id, t.pos)) AS DECIMAL(12,2)) AS diff
FROM b JOIN t ON b.name = t.name AND t.exchange_time >= b.datetime AND t.exchange_time < b.datetime + INTERVAL 60 SECOND
GROUP BY b.name, b.datetime, b.bar_close
"""


def bar_tick_reconcile_sql() -> str:
    from tickspark.sources.master import MASTER_ROWS_SQL

    return _BAR_TICK_RECONCILE_TEMPLATE.replace("{rows}", MASTER_ROWS_SQL)


BAR_TICK_RECONCILE_SQL = bar_tick_reconcile_sql()
