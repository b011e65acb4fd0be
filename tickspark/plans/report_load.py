"""Backtest-report load: day-leg rows and settings as separate tables, bad day rows rejected."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.sources.reports import report_day_legs, report_summary_parse

DAY_LEG_DDL = (
    "report_id bigint, date date, leg int, day_profit bigint, leg_pnl decimal(12,2), entry decimal(12,2), "
    "exit decimal(12,2), strike bigint, option_type string, stop_time string"
)


def report_ingest_job(spark: SparkSession, report_lines: DataFrame, store: str) -> DataFrame:
    """Write ``day_legs`` by month, ``settings`` and ``rejected`` under ``store``; returns the day-leg rows."""
    legs, rejected = report_day_legs(report_lines)
    legs = legs.withColumn("month", F.trunc("date", "month")).repartitionByRange("month", "report_id", "date", "leg")
    legs.write.mode("errorifexists").partitionBy("month").parquet(os.path.join(store, "day_legs"))
    report_summary_parse(report_lines).write.mode("errorifexists").parquet(os.path.join(store, "settings"))
    rejected.write.mode("errorifexists").parquet(os.path.join(store, "rejected"))
    return spark.read.schema(DAY_LEG_DDL).parquet(os.path.join(store, "day_legs")).select(
        *[c.split(" ")[0] for c in DAY_LEG_DDL.split(", ")]
    )
