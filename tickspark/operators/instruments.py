"""Instrument-master queries: lookups, option chains, live contracts and lists.

All take the typed master (``tickspark.sources.master``) and return DataFrames.
Lookups resolve a whole table of keys with one join instead of one scan per key.
Master-derived sides are left to AQE, which broadcasts them only when their
runtime size is under the broadcast threshold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.functions.contracts import option_type_code, option_type_label
from tickspark.schemas import MASTER_COLUMNS, UNIVERSE_COLUMNS
from tickspark.sources.master import master_ingest, master_rows, one_per_key, snapshot_of

def segment_name(code) -> F.Column:
    c = F.col(code) if isinstance(code, str) else code
    return F.when(c == 1, F.lit("NSECM")).when(c == 2, F.lit("NSEFO"))


def snapshot_master(dumps: DataFrame, as_of=None) -> DataFrame:
    """One row per (segment, id) of snapshot ``as_of`` (default: latest) from the raw parse."""
    rows = snapshot_of(master_rows(dumps, keep_line=True), dumps, as_of)
    return one_per_key(rows)


def _lookup(symbols: DataFrame, master: DataFrame, master_key: str) -> DataFrame:
    """symbol -> lowest exchange_instrument_id with ``master_key == symbol``; -1 when none."""
    ids = master.groupBy(F.col(master_key).alias("_key")).agg(F.min("exchange_instrument_id").alias("_id"))
    out = symbols.join(ids, symbols["symbol"] == ids["_key"], "left")
    return out.select("symbol", F.coalesce("_id", F.lit(-1).cast("bigint")).alias("exchange_instrument_id"))


def fo_lookup(symbols: DataFrame, dumps: DataFrame, as_of=None) -> DataFrame:
    """Futures-and-options symbol (contract description) to instrument id, -1 when unknown.

    Several rows with one description resolve to the lowest id.
    """
    master = snapshot_of(master_rows(dumps), dumps, as_of).filter(F.col("exchange_segment") == "NSEFO")
    return _lookup(symbols, master, "description")


def eq_lookup(symbols: DataFrame, dumps: DataFrame) -> DataFrame:
    """Equity name to cash-segment instrument id (series EQ or BE, any snapshot), -1 when unknown."""
    master = master_rows(dumps).filter(F.col("exchange_segment") == "NSECM")
    return _lookup(symbols, master, "name")


def ledger_symbols(positions: DataFrame, column: str) -> DataFrame:
    """Distinct values of a blank-padded ledger column, trimmed, as ``symbol``."""
    return positions.select(F.trim(column).alias("symbol")).distinct()


def instruments_by_id(pairs: DataFrame, dumps: DataFrame, as_of=None) -> DataFrame:
    """Master rows of one snapshot for (exchange_segment code, exchange_instrument_id) pairs.

    Segment code 1 is the cash segment, 2 futures and options. Pairs without a
    master row give nothing; each master row appears once.
    """
    keys = pairs.select(
        segment_name("exchange_segment").alias("_seg"), F.col("exchange_instrument_id").alias("_id")
    ).distinct()
    master = snapshot_master(dumps, as_of)
    cond = (master["exchange_segment"] == keys["_seg"]) & (master["exchange_instrument_id"] == keys["_id"])
    return master.join(keys, cond, "left_semi").select(*MASTER_COLUMNS)


def contract_requests(positions: DataFrame) -> DataFrame:
    """Distinct traded contract descriptions of the ledger, text trimmed, expiry as a date."""
    expiry = F.try_to_timestamp(F.trim("expiry"), F.lit("dd-MM-yyyy")).cast("date")
    return positions.select(
        F.trim("exchange").alias("exchange"),
        F.trim("instrument_type").alias("series"),
        F.trim("underlying").alias("name"),
        expiry.alias("expiry"),
        F.trim("option_type").alias("option_type"),
        F.col("strike").cast("int").alias("strike"),
    ).distinct()


def contract_resolve(requests: DataFrame, dumps: DataFrame, as_of=None) -> DataFrame:
    """Resolve (exchange, series, name, expiry, option_type, strike) to the lowest matching id.

    A null request field matches only a null master field. The master is reduced
    to one row per contract description before the join.
    """
    master = snapshot_of(master_rows(dumps), dumps, as_of)
    contracts = master.groupBy(
        F.col("exchange_segment").alias("_seg"),
        F.col("series").alias("_series"),
        F.col("name").alias("_name"),
        F.to_date("contract_expiration").alias("_exp"),
        F.col("option_type").alias("_opt"),
        F.col("strike_price").alias("_strike"),
    ).agg(F.min("exchange_instrument_id").alias("_id"))
    r = requests
    cond = (
        r["exchange"].eqNullSafe(contracts["_seg"])
        & r["series"].eqNullSafe(contracts["_series"])
        & r["name"].eqNullSafe(contracts["_name"])
        & r["expiry"].eqNullSafe(contracts["_exp"])
        & option_type_code(r["option_type"]).eqNullSafe(contracts["_opt"])
        & r["strike"].cast("decimal(10,2)").eqNullSafe(contracts["_strike"])
    )
    # A request maps to one contract key, but ids may repeat per key across lines: min again.
    joined = r.join(contracts, cond, "left")
    keys = ["exchange", "series", "name", "expiry", "option_type", "strike"]
    return joined.groupBy(*keys).agg(F.min("_id").alias("exchange_instrument_id"))


def index_option_chain(dumps: DataFrame, names=("NIFTY", "BANKNIFTY"), strikes=None, as_of=None) -> DataFrame:
    """Index option contracts (series OPTIDX) of ``names`` at ``strikes``, type decoded to CE / PE."""
    if strikes is None:
        strikes = list(range(21000, 22501, 100)) + list(range(46000, 49001, 100))
    master = snapshot_master(dumps, as_of)
    kept = master.filter(
        (F.col("series") == "OPTIDX")
        & F.col("name").isin(list(names))
        & F.col("strike_price").isin([float(s) for s in strikes])
    )
    return kept.select(
        "exchange_segment",
        "exchange_instrument_id",
        "name",
        "description",
        "series",
        "underlying_index_name",
        "contract_expiration",
        "strike_price",
        option_type_label("option_type").alias("option_type"),
    )


def _with_as_of(master: DataFrame, dumps: DataFrame, as_of) -> DataFrame:
    """Rows of snapshot ``as_of`` (default latest) with the snapshot date as column ``as_of``."""
    return snapshot_of(master, dumps, as_of).withColumn("as_of", F.col("snapshot_date"))


def horizon_filter(df: DataFrame, whole_days: bool = False) -> DataFrame:
    """Contracts expiring between ``as_of`` 00:00 and the first of as_of's month + 2 months, inclusive.

    The last day counts up to 00:00, or with ``whole_days`` to its end.
    """
    expiration = F.to_date("contract_expiration") if whole_days else F.col("contract_expiration")
    end = F.add_months(F.trunc("as_of", "month"), 2)
    return df.filter(expiration.cast("timestamp_ntz").between(F.col("as_of").cast("timestamp_ntz"), end.cast("timestamp_ntz")))


def live_derivatives(dumps: DataFrame, as_of=None) -> DataFrame:
    """Index futures / options and stock futures of one snapshot expiring within the horizon.

    FINNIFTY and stock options (OPTSTK) are not kept.
    """
    master = one_per_key(master_rows(dumps, keep_line=True))
    snap = _with_as_of(master, dumps, as_of)
    kept = snap.filter(
        F.col("series").isin("OPTIDX", "FUTIDX", "FUTSTK")
        & (F.col("name") != "FINNIFTY")
        & F.col("instrument_type").isin(1, 2)
    )
    return horizon_filter(kept).select(*UNIVERSE_COLUMNS)


WATCHLIST_SUFFIXES = ("TEX", "PHARM", "BANK")


def on_watchlist(equities: DataFrame, watchlist=None) -> DataFrame:
    """Equities whose name is watched: a list of names, a DataFrame with column ``watch_name``, or by default names ending in TEX, PHARM or BANK (exact case)."""
    if isinstance(watchlist, DataFrame):
        return equities.join(watchlist, equities["name"] == watchlist["watch_name"], "left_semi")
    if watchlist is not None:
        return equities.filter(F.col("name").isin(list(watchlist)))
    return equities.filter(reduce(lambda a, b: a | b, [F.col("name").endswith(s) for s in WATCHLIST_SUFFIXES]))


def equity_watchlist(dumps: DataFrame, watchlist=None) -> DataFrame:
    """Watch-listed cash equities (type 8, series EQ or BE) of every snapshot, distinct rows (see :func:`on_watchlist`)."""
    eq = master_rows(dumps).filter((F.col("instrument_type") == 8) & F.col("series").isin("EQ", "BE"))
    return on_watchlist(eq, watchlist).select(*UNIVERSE_COLUMNS).distinct()


def instrument_search(dumps: DataFrame, text: str = "nifty24f", as_of=None) -> DataFrame:
    """Instruments of one snapshot whose name or description contains ``text``, ignoring case."""
    master = snapshot_master(dumps, as_of)
    needle = F.lower(F.lit(text))
    hit = F.lower("name").contains(needle) | F.lower("description").contains(needle)
    return master.filter(F.coalesce(hit, F.lit(False))).select(
        "exchange_segment", "exchange_instrument_id", "name", "description", "series"
    )


def series_list(dumps: DataFrame) -> DataFrame:
    """Distinct series per segment over all snapshots (cash series unfiltered)."""
    m = master_rows(dumps, cash_series_filter=False)
    return m.filter(F.col("series").isNotNull()).select("exchange_segment", "series").distinct()


def expiry_list(dumps: DataFrame) -> DataFrame:
    """Distinct expiry dates per segment, series and underlying name."""
    m = master_rows(dumps).filter(F.col("contract_expiration").isNotNull())
    return m.select(
        "exchange_segment", "series", "name", F.to_date("contract_expiration").alias("expiry")
    ).distinct()


def option_type_list(dumps: DataFrame) -> DataFrame:
    """Distinct option types (CE / PE) listed per underlying and expiry."""
    m = master_rows(dumps).filter(F.col("series").isin("OPTIDX", "OPTSTK"))
    out = m.select(
        "name", F.to_date("contract_expiration").alias("expiry"), option_type_label("option_type").alias("option_type")
    )
    return out.filter(F.col("option_type").isNotNull()).distinct()


def index_list(dumps: DataFrame) -> DataFrame:
    """Distinct underlying index names per segment, as written."""
    m = master_rows(dumps).filter(F.col("underlying_index_name").isNotNull())
    return m.select("exchange_segment", "underlying_index_name").distinct()


def listed_index_expiries(dumps: DataFrame) -> DataFrame:
    """(underlying, expiry date) of index option contracts in any snapshot."""
    m = master_rows(dumps).filter((F.col("series") == "OPTIDX") & F.col("contract_expiration").isNotNull())
    return m.select(F.col("name").alias("underlying"), F.to_date("contract_expiration").alias("expiry")).distinct()


def description_expiry(dumps: DataFrame) -> DataFrame:
    """Contract description -> expiry date, the latest snapshot winning."""
    m = master_rows(dumps).filter(F.col("description").isNotNull())
    return m.groupBy(F.col("description").alias("_desc")).agg(
        F.max_by(F.to_date("contract_expiration"), F.struct("snapshot_date", "field_count", "contract_expiration")).alias(
            "_expiry"
        )
    )


def id_description(dumps: DataFrame) -> DataFrame:
    """(segment code, instrument id) -> contract description, the latest snapshot winning."""
    m = master_rows(dumps).filter(F.col("description").isNotNull())
    code = F.when(F.col("exchange_segment") == "NSECM", F.lit(1)).when(F.col("exchange_segment") == "NSEFO", F.lit(2))
    return m.groupBy(code.alias("_seg"), F.col("exchange_instrument_id").alias("_id")).agg(
        F.max_by("description", F.struct("snapshot_date", "field_count", "description")).alias("instrument_name")
    )


def listed_contracts(dumps: DataFrame, options_only: bool = False, with_strike: bool = False) -> DataFrame:
    """Terms of each futures-and-options contract by its description (``contract``), which bars and fills name.

    Where several rows of the loaded master share a description, the latest snapshot wins, then the
    lowest instrument id; ``with_strike`` leaves out rows cut short before the strike.
    """
    m = master_ingest(dumps).filter((F.col("exchange_segment") == "NSEFO") & F.col("description").isNotNull())
    if options_only:
        m = m.filter(F.col("instrument_type") == 2)
    if with_strike:
        m = m.filter(F.col("strike_price").isNotNull())
    terms = F.struct(
        "exchange_instrument_id", F.col("name").alias("underlying"), F.to_date("contract_expiration").alias("expiry"),
        F.col("strike_price").alias("strike"), option_type_label("option_type").alias("option_type"), "underlying_instrument_id",
    )
    latest = F.struct("snapshot_date", -F.col("exchange_instrument_id"))
    return m.groupBy(F.col("description").alias("contract")).agg(F.max_by(terms, latest).alias("_t")).select("contract", "_t.*")


# DuckDB statements of what these queries return, over views named after the tables.
def _sql():
    from tickspark.sources.master import MASTER_ALL_SERIES_SQL, MASTER_ONE_PER_KEY_SQL, MASTER_ROWS_SQL

    return MASTER_ROWS_SQL, MASTER_ALL_SERIES_SQL, MASTER_ONE_PER_KEY_SQL


_ROWS, _ALL_SERIES, _ONE = _sql()
_LATEST = "(SELECT max(snapshot_date) FROM master_dumps)"

SERIES_LIST_SQL = f"SELECT DISTINCT exchange_segment, series FROM ({_ALL_SERIES}) WHERE series IS NOT NULL"

EXPIRY_LIST_SQL = f"""
SELECT DISTINCT exchange_segment, series, name, CAST(contract_expiration AS DATE) AS expiry
FROM ({_ROWS}) WHERE contract_expiration IS NOT NULL
"""

OPTION_TYPE_LIST_SQL = f"""
SELECT DISTINCT name, CAST(contract_expiration AS DATE) AS expiry,
       CASE option_type WHEN 3 THEN 'CE' WHEN 4 THEN 'PE' END AS option_type
FROM ({_ROWS}) WHERE series IN ('OPTIDX', 'OPTSTK') AND option_type IN (3, 4)
"""

INDEX_LIST_SQL = f"""
SELECT DISTINCT exchange_segment, underlying_index_name FROM ({_ROWS}) WHERE underlying_index_name IS NOT NULL
"""

FO_LOOKUP_SQL = f"""
SELECT s.symbol, coalesce(m.id, -1) AS exchange_instrument_id
FROM (SELECT DISTINCT trim(instrument) AS symbol FROM positions) s
LEFT JOIN (SELECT description, min(exchange_instrument_id) AS id FROM ({_ROWS})
           WHERE exchange_segment = 'NSEFO' AND snapshot_date = {_LATEST} GROUP BY 1) m ON s.symbol = m.description
"""

EQ_LOOKUP_SQL = f"""
SELECT s.symbol, coalesce(m.id, -1) AS exchange_instrument_id
FROM (SELECT DISTINCT trim(underlying) AS symbol FROM positions) s
LEFT JOIN (SELECT name, min(exchange_instrument_id) AS id FROM ({_ROWS})
           WHERE exchange_segment = 'NSECM' GROUP BY 1) m ON s.symbol = m.name
"""

_UNIVERSE_COLS = ("exchange_segment, instrument_type, exchange_instrument_id, name, description, series, "
                  "underlying_index_name, contract_expiration, strike_price, option_type")

LIVE_DERIVATIVES_SQL = f"""
SELECT {_UNIVERSE_COLS} FROM ({_ONE})
WHERE snapshot_date = {_LATEST} AND series IN ('OPTIDX', 'FUTIDX', 'FUTSTK') AND name <> 'FINNIFTY'
  AND instrument_type IN (1, 2)
  AND contract_expiration BETWEEN CAST(snapshot_date AS TIMESTAMP)
      AND CAST(date_trunc('month', snapshot_date) + INTERVAL 2 MONTH AS TIMESTAMP)
"""

INDEX_OPTION_CHAIN_SQL = f"""
SELECT exchange_segment, exchange_instrument_id, name, description, series, underlying_index_name,
       contract_expiration, strike_price, CASE option_type WHEN 3 THEN 'CE' WHEN 4 THEN 'PE' END AS option_type
FROM ({_ONE})
WHERE snapshot_date = {_LATEST} AND series = 'OPTIDX' AND name IN ('NIFTY', 'BANKNIFTY')
  AND strike_price % 100 = 0
  AND (strike_price BETWEEN 21000 AND 22500 OR strike_price BETWEEN 46000 AND 49000)
"""

INSTRUMENT_SEARCH_SQL = f"""
SELECT exchange_segment, exchange_instrument_id, name, description, series FROM ({_ONE})
WHERE snapshot_date = {_LATEST}
  AND (contains(lower(name), 'nifty24f') OR contains(lower(description), 'nifty24f'))
"""

INSTRUMENTS_BY_ID_SQL = f"""
SELECT * FROM ({_ONE}) m
WHERE snapshot_date = {_LATEST}
  AND EXISTS (SELECT 1 FROM subscription_actions a
              WHERE m.exchange_instrument_id = a.exchange_instrument_id
                AND m.exchange_segment = CASE a.exchange_segment WHEN 1 THEN 'NSECM' WHEN 2 THEN 'NSEFO' END)
"""

EQUITY_WATCHLIST_SQL = f"""
SELECT DISTINCT {_UNIVERSE_COLS} FROM ({_ROWS})
WHERE instrument_type = 8 AND series IN ('EQ', 'BE')
  AND name IN (SELECT name FROM ({_ALL_SERIES}) WHERE exchange_segment = 'NSECM'
               AND (suffix(name, 'TEX') OR suffix(name, 'PHARM') OR suffix(name, 'BANK')))
"""

CONTRACT_RESOLVE_SQL = f"""
WITH r AS (
  SELECT DISTINCT trim(exchange) AS exchange, trim(instrument_type) AS series, trim(underlying) AS name,
         CAST(try_strptime(trim(expiry), '%d-%m-%Y') AS DATE) AS expiry, trim(option_type) AS option_type, strike
  FROM positions),
m AS (SELECT * FROM ({_ROWS}) WHERE snapshot_date = {_LATEST})
SELECT r.exchange, r.series, r.name, r.expiry, r.option_type, r.strike, min(m.exchange_instrument_id) AS exchange_instrument_id
FROM r LEFT JOIN m
  ON r.exchange IS NOT DISTINCT FROM m.exchange_segment AND r.series IS NOT DISTINCT FROM m.series
 AND r.name IS NOT DISTINCT FROM m.name AND r.expiry IS NOT DISTINCT FROM CAST(m.contract_expiration AS DATE)
 AND (CASE r.option_type WHEN 'CE' THEN 3 WHEN 'PE' THEN 4 END) IS NOT DISTINCT FROM m.option_type
 AND CAST(r.strike AS DECIMAL(10,2)) IS NOT DISTINCT FROM m.strike_price
GROUP BY 1, 2, 3, 4, 5, 6
"""


def listed_contracts_sql(options_only: bool = False) -> str:
    from tickspark.sources.master import MASTER_INGEST_SQL

    return f"""
SELECT DISTINCT ON (description) description AS contract, exchange_instrument_id, name AS underlying,
       CAST(contract_expiration AS DATE) AS expiry, strike_price AS strike,
       CASE option_type WHEN 3 THEN 'CE' WHEN 4 THEN 'PE' END AS option_type, underlying_instrument_id
FROM ({MASTER_INGEST_SQL})
WHERE exchange_segment = 'NSEFO' AND description IS NOT NULL{" AND instrument_type = 2" if options_only else ""}
ORDER BY description, snapshot_date DESC, exchange_instrument_id
"""
