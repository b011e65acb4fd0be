"""Instrument universe: the contracts to fetch bars for on a trading day.

Index futures and options whose strike lies on a ladder around the strikes
traded this month, expiring before the horizon, plus watch-listed cash
equities. One lazy plan: bounds (one aggregate) -> ladder (explode) ->
strike match (broadcast behind a size check) -> live filter -> union.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.operators import bars as B
from tickspark.operators.instruments import on_watchlist, horizon_filter
from tickspark.schemas import UNIVERSE_COLUMNS
from tickspark.sources.master import master_ingest


def resolve_as_of(dumps: DataFrame, as_of=None):
    """``as_of`` as given, else the greatest snapshot date (one scalar aggregate)."""
    if as_of is not None:
        return as_of
    return dumps.agg(F.max("snapshot_date")).first()[0]


def instrument_universe(
    spark: SparkSession,
    dumps: DataFrame,
    bars: DataFrame,
    as_of=None,
    limits=None,
    watchlist=None,
) -> DataFrame:
    """Distinct ten-column rows of (ladder-matched live derivatives) union (watch-listed equities)."""
    as_of = resolve_as_of(dumps, as_of)
    master = master_ingest(dumps)
    bounds = B.strike_bounds(spark, bars, as_of, limits)
    ladder = B.strike_ladder(bounds)
    ladder_rows = B.ladder_size_bound(bounds)

    day = F.lit(as_of).cast("date")
    snap = master.filter(F.col("snapshot_date") == day).withColumn("as_of", day)
    live = snap.filter(
        F.col("series").isin("OPTIDX", "FUTIDX", "FUTSTK")
        & (F.col("name") != "FINNIFTY")
        & F.col("instrument_type").isin(1, 2)
    )
    part_a = horizon_filter(B.ladder_filter(live, ladder, ladder_rows), whole_days=True).select(*UNIVERSE_COLUMNS)

    eq = master.filter((F.col("instrument_type") == 8) & F.col("series").isin("EQ", "BE"))
    part_b = on_watchlist(eq, watchlist).select(*UNIVERSE_COLUMNS)
    return part_a.unionByName(part_b).distinct()


def write_universe(universe: DataFrame, folder: str, as_of) -> str:
    """Write the universe for ``as_of`` sorted by name into ``folder/as_of=<date>``; returns the path."""
    path = os.path.join(folder, f"as_of={as_of}")
    universe.orderBy("name", "exchange_segment", "exchange_instrument_id").write.mode("errorifexists").parquet(path)
    return path


def instrument_universe_sql() -> str:
    """DuckDB statement of the universe for the latest snapshot with the default limits and watchlist."""
    from tickspark.sources.master import MASTER_ALL_SERIES_SQL, MASTER_INGEST_SQL

    cols = ", ".join(UNIVERSE_COLUMNS)
    return f"""
WITH m AS ({MASTER_INGEST_SQL}),
d AS (SELECT max(snapshot_date) AS as_of FROM master_dumps),
traded AS (
  SELECT CASE WHEN starts_with(name, 'NIFTY') THEN 'NIFTY' WHEN starts_with(name, 'BANKNIFTY') THEN 'BANKNIFTY' END AS underlying,
         TRY_CAST(regexp_replace(left(right(name, 7), 5), '[A-Za-z]', '', 'g') AS BIGINT) AS strike
  FROM option_bars, d WHERE (contains(name, 'CE') OR contains(name, 'PE')) AND month(datetime) = month(d.as_of)),
lim AS (SELECT * FROM (VALUES ('NIFTY', 21500, 21900, 50), ('BANKNIFTY', 47000, 48000, 100)) v(underlying, low, high, step)),
bounds AS (SELECT l.underlying, l.step, least(min(t.strike), l.low) AS lo, greatest(max(t.strike), l.high) AS hi
           FROM lim l LEFT JOIN traded t ON l.underlying = t.underlying GROUP BY l.underlying, l.low, l.high, l.step),
ladder AS (SELECT DISTINCT unnest(generate_series(lo, hi, step)) AS strike FROM bounds WHERE lo <= hi),
a AS (SELECT {cols} FROM m, d
      WHERE snapshot_date = d.as_of AND series IN ('OPTIDX', 'FUTIDX', 'FUTSTK') AND name <> 'FINNIFTY'
        AND instrument_type IN (1, 2) AND (instrument_type = 1 OR strike_price IN (SELECT strike FROM ladder))
        AND CAST(contract_expiration AS DATE) BETWEEN d.as_of
            AND CAST(date_trunc('month', d.as_of) + INTERVAL 2 MONTH AS DATE)),
b AS (SELECT {cols} FROM m
      WHERE instrument_type = 8 AND series IN ('EQ', 'BE')
        AND name IN (SELECT name FROM ({MASTER_ALL_SERIES_SQL}) WHERE exchange_segment = 'NSECM'
                     AND (suffix(name, 'TEX') OR suffix(name, 'PHARM') OR suffix(name, 'BANK'))))
SELECT DISTINCT * FROM (SELECT * FROM a UNION ALL SELECT * FROM b)
"""


INSTRUMENT_UNIVERSE_SQL = instrument_universe_sql()
