"""Instrument master: parse the broker's pipe-delimited dump lines into typed rows.

A dump holds one line per instrument per snapshot. Futures-and-options (NSEFO)
lines carry 18 fields (futures stop after the expiry), cash (NSECM) lines 13.
Lines may end in a carriage return, be blank, cut short, carry an extra
field, or be downloaded twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.functions.text import typed
from tickspark.schemas import CM_FIELD_COUNT, FO_FIELD_COUNT, MASTER_COLUMNS, MASTER_FIELDS

SEGMENT_FIELDS = {"NSEFO": FO_FIELD_COUNT, "NSECM": CM_FIELD_COUNT}
CASH_SERIES = ["EQ", "BE"]  # cash series the strategies trade


def _clean_lines(dumps: DataFrame) -> DataFrame:
    """Drop one trailing carriage return and skip lines blank after trimming spaces."""
    line = F.regexp_replace("line", "\r\\z", "")
    return dumps.withColumn("line", line).filter(F.trim("line") != "")


def _typed_fields(n_fields: int) -> list:
    parts = F.split("line", r"\|", -1)
    cols = []
    for i, (name, dtype) in enumerate(MASTER_FIELDS):
        if i < n_fields:
            cols.append(typed(F.get(parts, i), dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return cols + [F.size(parts).alias("field_count")]


def parse_segment(dumps: DataFrame, segment: str, keep_line: bool = False) -> DataFrame:
    """Typed master rows of one segment's dump lines, one row per non-blank line.

    Missing trailing fields and values that fail their type are null; a line with
    more fields than the segment defines keeps its leading fields and reports its
    ``field_count`` so callers can flag it.
    """
    n = SEGMENT_FIELDS[segment]
    cleaned = _clean_lines(dumps.filter(F.col("segment") == segment))
    extra = [F.col("line")] if keep_line else []
    return cleaned.select(F.col("snapshot_date"), *_typed_fields(n), *extra)


def master_fo_parse(dumps: DataFrame) -> DataFrame:
    """NSEFO dump lines to the 18 typed fields; lines with more fields are kept and flagged."""
    return parse_segment(dumps, "NSEFO")


def master_eq_parse(dumps: DataFrame) -> DataFrame:
    """NSECM dump lines to the first 13 typed fields, keeping series EQ or BE only."""
    return parse_segment(dumps, "NSECM").filter(F.col("series").isin(CASH_SERIES))


def master_rows(dumps: DataFrame, cash_series_filter: bool = True, keep_line: bool = False) -> DataFrame:
    """Both segments parsed, every snapshot, repeats kept (the raw typed master)."""
    fo = parse_segment(dumps, "NSEFO", keep_line)
    cm = parse_segment(dumps, "NSECM", keep_line)
    if cash_series_filter:
        cm = cm.filter(F.col("series").isin(CASH_SERIES))
    return fo.unionByName(cm)


def one_per_key(master: DataFrame) -> DataFrame:
    """One row per (snapshot_date, exchange_segment, exchange_instrument_id).

    Repeated lines collapse; among differing lines the one with the most fields wins,
    then the greatest line text. Needs the ``line`` column. ``max_by`` aggregates
    partially before the shuffle, so a key repeated many times stays cheap.
    """
    keys = ["snapshot_date", "exchange_segment", "exchange_instrument_id"]
    values = [c for c in MASTER_COLUMNS if c not in keys]
    picked = master.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.struct("field_count", "line")).alias("_row")
    )
    return picked.select(*keys, "_row.*").select(*MASTER_COLUMNS)


def master_ingest_frames(dumps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The typed, deduplicated master and its quarantine of bad lines.

    Quarantined: lines with more fields than their segment allows
    (``too_many_fields``) and lines without a readable instrument id (``no_instrument_id``).
    Cash rows outside series EQ and BE are dropped, as the cash parser does.
    """
    limit = F.when(F.col("exchange_segment_src") == "NSECM", CM_FIELD_COUNT).otherwise(FO_FIELD_COUNT)
    fo = parse_segment(dumps, "NSEFO", True).withColumn("exchange_segment_src", F.lit("NSEFO"))
    cm = parse_segment(dumps, "NSECM", True).withColumn("exchange_segment_src", F.lit("NSECM"))
    rows = fo.unionByName(cm)
    reason = (
        F.when(F.col("field_count") > limit, F.lit("too_many_fields"))
        .when(F.col("exchange_instrument_id").isNull(), F.lit("no_instrument_id"))
    )
    rows = rows.withColumn("reason", reason)
    quarantine = rows.filter(F.col("reason").isNotNull()).select(
        "snapshot_date", F.col("exchange_segment_src").alias("segment"), "line", "field_count", "reason"
    )
    good = rows.filter(F.col("reason").isNull())
    good = good.filter((F.col("exchange_segment_src") == "NSEFO") | F.col("series").isin(CASH_SERIES))
    return one_per_key(good.drop("reason", "exchange_segment_src")), quarantine


def master_ingest(dumps: DataFrame) -> DataFrame:
    """Typed, deduplicated master of every snapshot (bad lines set aside)."""
    return master_ingest_frames(dumps)[0]


def latest_snapshot_date(dumps: DataFrame):
    """The greatest snapshot date in the dumps; None for an empty table. Reads that column alone."""
    return dumps.agg(F.max("snapshot_date")).first()[0]


def snapshot_of(master: DataFrame, dumps: DataFrame, as_of=None) -> DataFrame:
    """Master rows of snapshot ``as_of`` (default: the greatest snapshot date).

    The date is known before the plan is made, so the filter reaches the scan and
    other snapshots are neither read nor parsed.
    """
    day = latest_snapshot_date(dumps) if as_of is None else as_of
    return master.filter(F.col("snapshot_date") == F.lit(day).cast("date"))


def _master_parse_sql(segment: str, n_fields: int, series_filter: bool, keep_line: bool = False) -> str:
    """DuckDB statement of the typed master rows of one segment's dump lines."""
    duck = {"string": "VARCHAR", "bigint": "BIGINT", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}
    cols = []
    for i, (name, dtype) in enumerate(MASTER_FIELDS):
        target = duck.get(dtype, dtype.upper())
        if i < n_fields:
            cols.append(f"TRY_CAST(nullif(trim(parts[{i + 1}]), '') AS {target}) AS {name}")
        else:
            cols.append(f"CAST(NULL AS {target}) AS {name}")
    where = " AND series IN ('EQ', 'BE')" if series_filter else ""
    return f"""
SELECT * FROM (
  SELECT snapshot_date, {", ".join(cols)}, CAST(len(parts) AS INTEGER) AS field_count{", line" if keep_line else ""}
  FROM (SELECT snapshot_date, string_split(regexp_replace(line, '\\r$', ''), '|') AS parts,
               regexp_replace(line, '\\r$', '') AS line
        FROM master_dumps
        WHERE segment = '{segment}' AND trim(regexp_replace(line, '\\r$', '')) <> ''))
WHERE true{where}
"""


# DuckDB statements of what these queries return, over views named after the tables.
MASTER_FO_PARSE_SQL = _master_parse_sql("NSEFO", FO_FIELD_COUNT, False)
MASTER_EQ_PARSE_SQL = _master_parse_sql("NSECM", CM_FIELD_COUNT, True)

# Both segments, every snapshot, repeats kept; the cash rows with and without the series filter.
MASTER_ROWS_SQL = f"{MASTER_FO_PARSE_SQL} UNION ALL {MASTER_EQ_PARSE_SQL}"
MASTER_ALL_SERIES_SQL = f"{MASTER_FO_PARSE_SQL} UNION ALL {_master_parse_sql('NSECM', CM_FIELD_COUNT, False)}"
# One row per (snapshot, segment, id): most fields, then the greatest line, as the ingest keeps.
MASTER_ONE_PER_KEY_SQL = f"""
SELECT * EXCLUDE (line, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, exchange_segment, exchange_instrument_id
                               ORDER BY field_count DESC, line DESC) AS rn
  FROM ({_master_parse_sql("NSEFO", FO_FIELD_COUNT, False, True)} UNION ALL
        {_master_parse_sql("NSECM", CM_FIELD_COUNT, True, True)}))
WHERE rn = 1
"""

# The ingested master: over-long and id-less lines set aside, one row per key.
MASTER_INGEST_SQL = f"""
SELECT * EXCLUDE (line, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, exchange_segment, exchange_instrument_id
                               ORDER BY field_count DESC, line DESC) AS rn
  FROM (SELECT * FROM ({_master_parse_sql("NSEFO", FO_FIELD_COUNT, False, True)}) WHERE field_count <= 18
        UNION ALL
        SELECT * FROM ({_master_parse_sql("NSECM", CM_FIELD_COUNT, True, True)}) WHERE field_count <= 13)
  WHERE exchange_instrument_id IS NOT NULL)
WHERE rn = 1
"""

MASTER_SNAPSHOT_SQL = f"SELECT * FROM ({MASTER_INGEST_SQL}) WHERE snapshot_date = (SELECT max(snapshot_date) FROM master_dumps)"
