"""Holes in landed one-minute bars, as requests for the candles that would fill them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickspark.operators.instruments import listed_contracts_sql

#: The session's first minute, in minutes from midnight, and its length.
SESSION_START = 9 * 60 + 15
SESSION_MINUTES = 375
_WORD = 64


def covered_minutes(bars: DataFrame) -> DataFrame:
    """(name, date, covered): the session minutes with a bar, as a bitmap of ``SESSION_MINUTES`` bits in longs.

    Bitmaps combine before the shuffle, so a contract-day is one small row however often its bars
    have landed.
    """
    minute = F.hour("datetime") * 60 + F.minute("datetime") - SESSION_START
    b = bars.select("name", F.to_date("datetime").alias("date"), minute.alias("_m"))
    b = b.filter(F.col("_m").between(0, SESSION_MINUTES - 1))
    bit = F.expr(f"shiftleft(1L, _m % {_WORD})")
    words = [
        F.coalesce(F.bit_or(F.when(F.floor(F.col("_m") / _WORD) == k, bit)), F.lit(0).cast("long"))
        for k in range(-(-SESSION_MINUTES // _WORD))
    ]
    return b.groupBy("name", "date").agg(*[w.alias(f"_w{k}") for k, w in enumerate(words)]).select(
        "name", "date", F.array(*[f"_w{k}" for k in range(len(words))]).alias("covered")
    )


def _holes() -> F.Column:
    """Unbroken runs of clear bits in ``covered`` as (first, last) minutes of the session."""
    def clear(m):
        return F.getbit(F.get("covered", F.floor(m / _WORD).cast("int")), (m % _WORD).cast("int")) == 0

    minutes = F.sequence(F.lit(0), F.lit(SESSION_MINUTES - 1))
    firsts = F.filter(minutes, lambda m: clear(m) & ((m == 0) | ~clear(F.greatest(m - 1, F.lit(0)))))
    lasts = F.filter(minutes, lambda m: clear(m) & ((m == SESSION_MINUTES - 1) | ~clear(F.least(m + 1, F.lit(SESSION_MINUTES - 1)))))
    return F.arrays_zip(firsts.alias("first"), lasts.alias("last"))


def bar_backfill_requests(bars: DataFrame, contracts: DataFrame) -> DataFrame:
    """One candle request for each run of session minutes that a name's bars do not cover.

    A name is expected on every trading day (a date with a session bar of any name) from its first
    to its last. Days that it lacks altogether follow from the numbers of the days around them, so
    expected minutes are never built as rows. ``contracts`` (see ``listed_contracts``) gives the
    instrument id to ask for, null for an unlisted name.
    """
    covered = covered_minutes(bars)
    # One row for each date of the calendar.
    days = covered.select("date").distinct().withColumn("_n", F.row_number().over(Window.orderBy("date")))
    numbered = covered.join(days, "date").withColumn(
        "_last", F.lag("_n").over(Window.partitionBy("name").orderBy("date"))
    )
    partly = numbered.select("name", "date", F.inline(_holes()).alias("first", "last"))
    absent = numbered.filter(F.col("_n") > F.col("_last") + 1).select(
        "name", F.explode(F.sequence(F.col("_last") + 1, F.col("_n") - 1)).alias("_n")
    )
    whole = absent.join(days, "_n").select("name", "date", F.lit(0).alias("first"), F.lit(SESSION_MINUTES - 1).alias("last"))
    ids = contracts.select(F.col("contract").alias("name"), "exchange_instrument_id")

    def at(minute: str) -> F.Column:
        return F.col("date").cast("timestamp_ntz") + F.make_dt_interval(mins=F.col(minute) + SESSION_START)

    return partly.unionByName(whole).join(ids, "name", "left").select(
        "name", "exchange_instrument_id", at("first").alias("start_time"), at("last").alias("end_time"),
        (F.col("last") - F.col("first") + 1).cast("int").alias("minutes"),
    )


# DuckDB statement of the requests, with every expected minute as a row, over views named after the tables.
BAR_BACKFILL_REQUESTS_SQL = f"""
WITH b AS (SELECT DISTINCT name, CAST(datetime AS DATE) AS d, date_trunc('minute', datetime) AS m FROM option_bars
           WHERE CAST(datetime AS TIME) >= TIME '09:15:00' AND CAST(datetime AS TIME) < TIME '15:30:00'),
days AS (SELECT DISTINCT d FROM b),
spans AS (SELECT name, min(d) AS lo, max(d) AS hi FROM b GROUP BY 1),
expected AS (SELECT name, d, d + INTERVAL 555 MINUTE + to_minutes(CAST(k AS INTEGER)) AS m
             FROM spans JOIN days ON d BETWEEN lo AND hi, range({SESSION_MINUTES}) r(k)),
missing AS (SELECT e.name, e.d, e.m, row_number() OVER (PARTITION BY e.name, e.d ORDER BY e.m) AS rn
            FROM expected e ANTI JOIN b ON e.name = b.name AND e.m = b.m),
runs AS (SELECT name, min(m) AS start_time, max(m) AS end_time, CAST(count(*) AS INTEGER) AS minutes
         FROM missing GROUP BY name, d, m - to_minutes(CAST(rn AS INTEGER)))
SELECT r.name, c.exchange_instrument_id, r.start_time, r.end_time, r.minutes
FROM runs r LEFT JOIN ({listed_contracts_sql()}) c ON r.name = c.contract
"""
