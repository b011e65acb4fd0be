"""Strategy-report metrics over parsed day rows (one row per report and day).

Windows here are partitioned by report; a report covers one backtest's trading
days, so its partition is bounded by the calendar, not by data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickspark.operators.asof import asof_join


def _trunc_div(num, den) -> F.Column:
    """Integer division truncated toward zero; null when ``den`` is 0 or null."""
    n, d = F.col(num) if isinstance(num, str) else num, F.col(den) if isinstance(den, str) else den
    return F.when(d != 0, (n.cast("decimal(38,0)") / d.cast("decimal(38,0)")).cast("bigint"))


def pnl_summary(days: DataFrame) -> DataFrame:
    """Per report: day count, total, truncated mean, best, worst, win/loss counts and means, win share."""
    p = F.col("profit")
    agg = days.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum(p).alias("total"),
        F.max(p).alias("best"),
        F.min(p).alias("worst"),
        F.count(F.when(p > 0, F.lit(1))).alias("wins"),
        F.count(F.when(p < 0, F.lit(1))).alias("losses"),
        F.sum(F.when(p > 0, p)).alias("_win_sum"),
        F.sum(F.when(p < 0, p)).alias("_loss_sum"),
    )
    win_pct = F.round(F.col("wins").cast("decimal(20,0)") * F.lit(100) / F.col("days").cast("decimal(20,0)"), 2)
    return agg.select(
        "report_id",
        "days",
        F.col("total").cast("bigint").alias("total"),
        _trunc_div("total", "days").alias("mean_day"),
        F.col("best").cast("bigint").alias("best"),
        F.col("worst").cast("bigint").alias("worst"),
        "wins",
        "losses",
        _trunc_div("_win_sum", "wins").alias("win_mean"),
        _trunc_div("_loss_sum", "losses").alias("loss_mean"),
        win_pct.cast("decimal(6,2)").alias("win_pct"),
    )


def report_index(summary: DataFrame) -> DataFrame:
    """Per report, the legs section's Index value upper-cased (Banknifty -> BANKNIFTY)."""
    legs = summary.filter((F.col("section") == "leg") & (F.col("field") == "Index"))
    return legs.groupBy("report_id").agg(F.upper(F.min_by("value", "item")).alias("underlying"))


def expiry_pnl(days: DataFrame, index: DataFrame, listed: DataFrame) -> DataFrame:
    """Profit and day count per expiry week: each day goes to the earliest listed expiry on or after it.

    ``listed`` holds (underlying, expiry). The pick is a forward as-of join, so
    no day is paired with every later expiry.
    """
    d = days.join(index, "report_id", "left").withColumn("_t", F.col("date").cast("timestamp_ntz"))
    lst = listed.withColumn("_t", F.col("expiry").cast("timestamp_ntz"))
    j = asof_join(d, lst, by=["underlying"], left_time="_t", right_time="_t", values=["expiry"],
                  bucket="month", direction="forward")
    out = j.withColumn("expiry", F.col("asof.expiry"))
    return out.groupBy("report_id", "expiry").agg(
        F.sum("profit").cast("bigint").alias("profit"), F.count(F.lit(1)).alias("days")
    )


def max_drawdown(days: DataFrame) -> DataFrame:
    """Deepest fall of cumulative profit below its running peak (peak starts at 0), with dates."""
    w = Window.partitionBy("report_id").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    c = days.withColumn("cum", F.sum("profit").over(w))
    c = c.withColumn("peak", F.greatest(F.lit(0), F.max("cum").over(w))).withColumn("dd", F.col("cum") - F.col("peak"))
    trough = c.groupBy("report_id").agg(
        F.min("dd").alias("_min_dd"),
        F.min_by(F.struct("date", "peak"), F.struct("dd", "date")).alias("_tr"),
    )
    j = c.join(trough, "report_id")
    has_dd = F.col("_min_dd") < 0
    peak_rows = j.filter(
        has_dd & (F.col("_tr.peak") > 0) & (F.col("date") < F.col("_tr.date")) & (F.col("cum") == F.col("_tr.peak"))
    ).groupBy("report_id").agg(F.max("date").alias("peak_date"))
    base = trough.select(
        "report_id",
        F.least(F.col("_min_dd"), F.lit(0)).cast("bigint").alias("max_drawdown"),
        F.when(F.col("_min_dd") < 0, F.col("_tr.date")).alias("trough_date"),
    )
    return base.join(peak_rows, "report_id", "left")


def streaks(days: DataFrame) -> DataFrame:
    """Longest runs of consecutive winning and losing days (a zero day ends both)."""
    sign = F.signum("profit").cast("int")
    d = days.withColumn("_s", sign)
    w_all = Window.partitionBy("report_id").orderBy("date")
    w_sign = Window.partitionBy("report_id", "_s").orderBy("date")
    g = d.withColumn("_grp", F.row_number().over(w_all) - F.row_number().over(w_sign))
    runs = g.groupBy("report_id", "_s", "_grp").agg(F.count(F.lit(1)).alias("_len"))
    out = runs.groupBy("report_id").agg(
        F.coalesce(F.max(F.when(F.col("_s") == 1, F.col("_len"))), F.lit(0)).cast("int").alias("win_streak"),
        F.coalesce(F.max(F.when(F.col("_s") == -1, F.col("_len"))), F.lit(0)).cast("int").alias("loss_streak"),
    )
    reports = days.select("report_id").distinct()
    return reports.join(out, "report_id", "left").select(
        "report_id", F.coalesce("win_streak", F.lit(0)).alias("win_streak"),
        F.coalesce("loss_streak", F.lit(0)).alias("loss_streak"),
    )


def stop_hit_histogram(days: DataFrame) -> DataFrame:
    """Days with exactly k stopped legs, for every k from 0 to the report's greatest leg count."""
    counts = days.groupBy("report_id", F.col("stopped_legs").alias("k")).agg(F.count(F.lit(1)).alias("_n"))
    ks = days.groupBy("report_id").agg(F.max("legs").alias("_max")).select(
        "report_id", F.explode(F.sequence(F.lit(0), F.coalesce("_max", F.lit(0)))).alias("k")
    )
    j = ks.join(counts, ["report_id", "k"], "left")
    return j.select("report_id", F.col("k").cast("int"), F.coalesce("_n", F.lit(0)).cast("bigint").alias("days"))


def monthly_pnl(days: DataFrame) -> DataFrame:
    """Year-by-month profit grid per report, zero-filled, with the yearly total."""
    d = days.select("report_id", F.year("date").alias("year"), F.month("date").alias("_m"), "profit")
    grid = d.groupBy("report_id", "year").pivot("_m", list(range(1, 13))).agg(F.sum("profit"))
    months = [F.coalesce(F.col(str(m)), F.lit(0)).cast("bigint").alias(f"m{m:02d}") for m in range(1, 13)]
    out = grid.select("report_id", F.col("year").cast("int"), *months)
    total = sum((F.col(f"m{m:02d}") for m in range(1, 13)), F.lit(0))
    return out.withColumn("total", total.cast("bigint"))


MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def report_metrics(days: DataFrame, reports: DataFrame) -> DataFrame:
    """(report_id, metric, value) with the metrics' names as an exported report prints them.

    ``reports`` has (report_id, legs) for every report, with the most legs that one day can
    hold. A report without days has drawdown, streaks and stop counts of 0 and no months.
    """
    value = F.coalesce("value", F.lit(0)).cast("bigint").alias("value")
    falls = max_drawdown(days).select("report_id", "max_drawdown").join(streaks(days), "report_id")
    single = {"Max Drawdown (MDD)": "max_drawdown", "Max Winning Streak": "win_streak", "Max Losing Streak": "loss_streak"}
    named = F.array(*[F.struct(F.lit(k).alias("metric"), F.col(v).cast("bigint").alias("value")) for k, v in single.items()])
    extremes = reports.join(falls, "report_id", "left").select("report_id", F.inline(named)).select("report_id", "metric", value)
    counts = days.groupBy("report_id", F.col("stopped_legs").alias("k")).agg(F.count(F.lit(1)).alias("value"))
    stops = reports.select("report_id", F.explode(F.sequence(F.lit(0), "legs")).alias("k")).join(counts, ["report_id", "k"], "left")
    stops = stops.select("report_id", F.concat("k", F.lit(" SL/TP Hit Count")).alias("metric"), value)
    columns = {name: f"m{k:02d}" for k, name in enumerate(MONTHS, 1)} | {"Total": "total"}
    cells = F.array(*[F.struct(F.concat("year", F.lit(f" {k}")).alias("metric"), F.col(v).alias("value")) for k, v in columns.items()])
    return extremes.unionByName(stops).unionByName(monthly_pnl(days).select("report_id", F.inline(cells)))


# DuckDB statements of what these queries return, over views named after the tables.
def _days_sql() -> str:
    from tickspark.sources.reports import REPORT_DAYS_PARSE_SQL

    return REPORT_DAYS_PARSE_SQL


PNL_SUMMARY_SQL = f"""
WITH a AS (
  SELECT report_id, count(*) AS days, sum(profit) AS total, max(profit) AS best, min(profit) AS worst,
         count(*) FILTER (WHERE profit > 0) AS wins, count(*) FILTER (WHERE profit < 0) AS losses,
         sum(profit) FILTER (WHERE profit > 0) AS win_sum, sum(profit) FILTER (WHERE profit < 0) AS loss_sum
  FROM ({_days_sql()}) GROUP BY 1)
SELECT report_id, days, CAST(total AS BIGINT) AS total,
       CAST(CASE WHEN days <> 0 THEN sign(total) * (abs(total) // days) END AS BIGINT) AS mean_day,
       CAST(best AS BIGINT) AS best, CAST(worst AS BIGINT) AS worst, wins, losses,
       CAST(CASE WHEN wins <> 0 THEN sign(win_sum) * (abs(win_sum) // wins) END AS BIGINT) AS win_mean,
       CAST(CASE WHEN losses <> 0 THEN sign(loss_sum) * (abs(loss_sum) // losses) END AS BIGINT) AS loss_mean,
       CAST((wins * 20000 + days) // (2 * days) AS DECIMAL(10, 0)) * 0.01 AS win_pct
FROM a
"""

MAX_DRAWDOWN_SQL = f"""
WITH c AS (
  SELECT report_id, date, cum, greatest(0, max(cum) OVER w) AS peak
  FROM (SELECT report_id, date, sum(profit) OVER (PARTITION BY report_id ORDER BY date) AS cum FROM ({_days_sql()}))
  WINDOW w AS (PARTITION BY report_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
t AS (SELECT report_id, min(cum - peak) AS dd, arg_min(date, (cum - peak, date)) AS trough,
             arg_min(peak, (cum - peak, date)) AS trough_peak FROM c GROUP BY 1)
SELECT t.report_id, CAST(least(t.dd, 0) AS BIGINT) AS max_drawdown,
       CASE WHEN t.dd < 0 THEN t.trough END AS trough_date,
       (SELECT max(c.date) FROM c WHERE c.report_id = t.report_id AND t.dd < 0 AND t.trough_peak > 0
          AND c.date < t.trough AND c.cum = t.trough_peak) AS peak_date
FROM t
"""

STREAKS_SQL = f"""
WITH d AS (SELECT report_id, date, sign(profit) AS s,
                  row_number() OVER (PARTITION BY report_id ORDER BY date)
                  - row_number() OVER (PARTITION BY report_id, sign(profit) ORDER BY date) AS g
           FROM ({_days_sql()})),
r AS (SELECT report_id, s, g, count(*) AS n FROM d GROUP BY 1, 2, 3)
SELECT report_id, CAST(coalesce(max(n) FILTER (WHERE s = 1), 0) AS INTEGER) AS win_streak,
       CAST(coalesce(max(n) FILTER (WHERE s = -1), 0) AS INTEGER) AS loss_streak
FROM r GROUP BY 1
"""

STOP_HIT_HISTOGRAM_SQL = f"""
WITH d AS ({_days_sql()}),
k AS (SELECT report_id, unnest(generate_series(0, max(legs))) AS k FROM d GROUP BY 1)
SELECT k.report_id, CAST(k.k AS INTEGER) AS k,
       (SELECT count(*) FROM d WHERE d.report_id = k.report_id AND d.stopped_legs = k.k) AS days
FROM k
"""

MONTHLY_PNL_SQL = f"""
SELECT report_id, CAST(year(date) AS INTEGER) AS year,
       {", ".join(f"CAST(coalesce(sum(profit) FILTER (WHERE month(date) = {m}), 0) AS BIGINT) AS m{m:02d}" for m in range(1, 13))},
       CAST(coalesce(sum(profit), 0) AS BIGINT) AS total
FROM ({_days_sql()}) GROUP BY 1, 2
"""


def expiry_pnl_sql() -> str:
    from tickspark.operators.backtest import _LISTED_SQL
    from tickspark.sources.master import MASTER_ROWS_SQL
    from tickspark.sources.reports import REPORT_SUMMARY_PARSE_SQL

    return f"""
WITH idx AS (SELECT report_id, upper(arg_min(value, item)) AS underlying FROM ({REPORT_SUMMARY_PARSE_SQL})
             WHERE section = 'leg' AND field = 'Index' GROUP BY 1),
listed AS ({_LISTED_SQL.format(rows=MASTER_ROWS_SQL)}),
d AS (SELECT d.*, i.underlying FROM ({_days_sql()}) d LEFT JOIN idx i USING (report_id)),
e AS (SELECT d.report_id, d.profit,
             (SELECT min(l.expiry) FROM listed l WHERE l.underlying = d.underlying AND l.expiry >= d.date) AS expiry
      FROM d)
SELECT report_id, expiry, CAST(sum(profit) AS BIGINT) AS profit, count(*) AS days FROM e GROUP BY 1, 2
"""


REPORT_INGEST_SQL = r"""
WITH l AS (SELECT DISTINCT report_id, line_no, line FROM report_lines),
d AS (SELECT report_id, line_no, string_split(line, ',') AS cells FROM l
      WHERE regexp_matches(trim(string_split(line, ',')[1]), '^\d{2} [A-Z][a-z]{2} \d{4} \([A-Z][a-z]{2}\)$')),
f AS (SELECT *, CAST(try_strptime(substr(trim(cells[1]), 1, 11), '%d %b %Y') AS DATE) AS date,
             row_number() OVER (PARTITION BY report_id, CAST(try_strptime(substr(trim(cells[1]), 1, 11), '%d %b %Y') AS DATE)
                                ORDER BY line_no) AS rn
      FROM d),
legs AS (SELECT report_id, date, CAST(trunc(TRY_CAST(trim(cells[2]) AS DECIMAL(12,2))) AS BIGINT) AS day_profit,
                i - 7 AS leg, trim(cells[i]) AS cell
         FROM f, range(8, len(cells) + 1) r(i) WHERE rn = 1),
p AS (SELECT *, '^(-?\d+(?:\.\d+)?) \((-?\d+(?:\.\d+)?)-(-?\d+(?:\.\d+)?) = (-?\d+(?:\.\d+)?)\) (\d+)(CE|PE)(?: (\d{2}:\d{2}:\d{2}))?$' AS re
      FROM legs)
SELECT report_id, date, CAST(leg AS INTEGER) AS leg, day_profit,
       TRY_CAST(regexp_extract(cell, re, 1) AS DECIMAL(12,2)) AS leg_pnl,
       TRY_CAST(regexp_extract(cell, re, 2) AS DECIMAL(12,2)) AS entry,
       TRY_CAST(regexp_extract(cell, re, 3) AS DECIMAL(12,2)) AS exit,
       TRY_CAST(regexp_extract(cell, re, 5) AS BIGINT) AS strike,
       regexp_extract(cell, re, 6) AS option_type,
       nullif(regexp_extract(cell, re, 7), '') AS stop_time
FROM p WHERE regexp_matches(cell, re)
"""


EXPIRY_PNL_SQL = expiry_pnl_sql()
