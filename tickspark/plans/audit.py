"""Nightly integrity audit over the stored tables, written as a dated findings table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tickspark.operators.integrity import audit_findings, fk_orphans, offending_rows
from tickspark.plans.store import overwrite_partitions


def keyed_tables(tables) -> dict[str, tuple[DataFrame, list[str]]]:
    """The market-data and subscription tables under audit, with their keys."""
    return {
        "option_bars": (tables.option_bars, ["name", "datetime"]),
        "positions": (tables.positions, ["id"]),
        "subscribers": (tables.subscribers, ["id"]),
        "strategies": (tables.strategies, ["id"]),
        "strategy_params": (tables.strategy_params, ["id"]),
        "order_events": (tables.order_events, ["event_id"]),
    }


def table_integrity_audit_job(spark: SparkSession, tables, store: str, audit_date) -> DataFrame:
    """Write offending rows per check, then the findings that follow from them (with ``audit_date``); returns the findings."""
    keyed = keyed_tables(tables)
    day = F.lit(audit_date).cast("date")
    orphans = fk_orphans(tables.strategies, tables.strategy_params, tables.subscribers, tables.positions, tables.order_events)

    def write(rows: DataFrame, name: str, by: list[str]) -> DataFrame:
        path = os.path.join(store, name)
        overwrite_partitions(rows.withColumn("audit_date", day), path, by)
        return spark.read.schema(StructType([*rows.schema, StructField("audit_date", DateType())])).parquet(path).filter(F.col("audit_date") == day)

    offenders = write(offending_rows(keyed, orphans), "offending_rows", ["audit_date", "check"])
    return write(audit_findings(keyed, offenders), "findings", ["audit_date"]).select("table_name", "check", "value")


# DuckDB statement of the findings, over views named after the tables.
def _table_checks_sql(table: str, keys: str) -> str:
    return f"""
SELECT '{table}' AS table_name, 'rows' AS "check", count(*) AS value FROM {table}
UNION ALL SELECT '{table}', 'repeated_rows', (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))
UNION ALL SELECT '{table}', 'key_repeats', coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM {table}
    WHERE {" AND ".join(k + " IS NOT NULL" for k in keys.split(", "))} GROUP BY {keys} HAVING count(*) > 1)), 0)
"""


def table_integrity_audit_sql() -> str:
    from tickspark.operators.integrity import FK_ORPHANS_SQL

    tables = [("option_bars", "name, datetime"), ("positions", "id"), ("subscribers", "id"), ("strategies", "id"),
              ("strategy_params", "id"), ("order_events", "event_id")]
    parts = [_table_checks_sql(t, k) for t, k in tables]
    parts.append(f"""
SELECT c.table_name, 'orphans', coalesce(o.n, 0)
FROM (VALUES ('strategy_params'), ('subscribers'), ('positions')) c(table_name)
LEFT JOIN (SELECT child_table, count(*) AS n FROM ({FK_ORPHANS_SQL}) GROUP BY 1) o ON c.table_name = o.child_table
""")
    return " UNION ALL ".join(parts)


TABLE_INTEGRITY_AUDIT_SQL = table_integrity_audit_sql()
