"""Table integrity and maintenance: counts, orphans, constraints, keyed updates and inserts.

Plain Parquet has no constraints or transactions, so the rules a database would
enforce on write are checked here as queries, and mutations produce new tables.
"""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.session import ensure_checkpoint_dir


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of every table (repeats included), one row per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def orphans(child: DataFrame, child_name: str, fk: str, parent: DataFrame, parent_key: str,
            child_id: str = "id") -> DataFrame:
    """Child rows whose non-null ``fk`` matches no ``parent_key`` value."""
    keys = parent.select(F.col(parent_key).alias("_pk")).filter(F.col("_pk").isNotNull()).distinct()
    c = child.filter(F.col(fk).isNotNull())
    missing = c.join(keys, c[fk] == keys["_pk"], "left_anti")
    return missing.select(
        F.lit(child_name).alias("child_table"),
        F.lit(fk).alias("fk_column"),
        F.col(child_id).cast("bigint").alias("child_id"),
        F.col(fk).cast("bigint").alias("fk_value"),
    )


def strategy_fk_checks(strategies, params, subscribers, positions, events) -> list[tuple]:
    """The foreign keys of the subscription schema: (child, name, fk, parent, parent key, child id)."""
    return [
        (params, "strategy_params", "strategy_id", strategies, "id", "id"),
        (subscribers, "subscribers", "strategy_id", strategies, "id", "id"),
        (positions, "positions", "strategy_id", strategies, "id", "id"),
        (positions, "positions", "order_id", events, "app_order_id", "id"),
    ]


def fk_orphans(strategies, params, subscribers, positions, events) -> DataFrame:
    """Every foreign-key orphan of the schema, one row per (child table, fk column, child id)."""
    checks = strategy_fk_checks(strategies, params, subscribers, positions, events)
    return reduce(DataFrame.unionByName, [orphans(c, n, fk, p, pk, cid) for c, n, fk, p, pk, cid in checks])


# Declared column rules: (table, column, rule kind, limit).
SUBSCRIBER_RULES = [
    ("customer_id", "not_null", None),
    ("strategy_id", "not_null", None),
    ("run_counter", "not_null", None),
    ("is_active", "not_null", None),
    ("is_active", "max_length", 1),
]
POSITION_RULES = [
    ("id", "not_null", None),
    ("exchange", "max_length", 7),
    ("instrument", "max_length", 50),
    ("underlying", "max_length", 20),
    ("expiry", "max_length", 10),
    ("instrument_type", "max_length", 10),
    ("condition_type", "max_length", 20),
    ("product_type", "max_length", 7),
    ("deployment_type", "max_length", 10),
    ("traded_price", "abs_below", 100000000),
    ("amount", "abs_below", 1000000000),
]


def _rule_name(column: str, kind: str, limit) -> str:
    return f"{column} {kind}" if limit is None else f"{column} {kind} {limit}"


def _broken(column: str, kind: str, limit) -> F.Column:
    c = F.col(column)
    if kind == "not_null":
        return c.isNull()
    if kind == "max_length":
        return F.length(c) > limit
    if kind == "abs_below":
        return F.abs(c) >= limit
    raise ValueError(kind)


def rule_violations(df: DataFrame, table: str, rules, id_col: str = "id") -> DataFrame:
    """One row per (row, broken rule): the rules are evaluated as an array and exploded."""
    checks = F.array_compact(
        F.array(*[F.when(_broken(c, k, lim), F.lit(_rule_name(c, k, lim))) for c, k, lim in rules])
    )
    return df.select(
        F.lit(table).alias("table_name"), F.col(id_col).cast("bigint").alias("id"), F.explode(checks).alias("rule")
    )


def constraint_violations(subscribers: DataFrame, positions: DataFrame) -> DataFrame:
    """Rows breaking not-null, text-length (as stored, padding included) or precision rules."""
    return rule_violations(subscribers, "subscribers", SUBSCRIBER_RULES).unionByName(
        rule_violations(positions, "positions", POSITION_RULES)
    )


def subscription_term(subscribers: DataFrame, days: int = 30) -> DataFrame:
    """Start + ``days`` against the stored end date."""
    term_end = F.date_add("start_date", days)
    return subscribers.select(
        "id",
        "start_date",
        "end_date",
        term_end.alias("term_end"),
        F.when(F.col("end_date").isNotNull(), F.col("end_date") == term_end).alias("matches"),
        (F.col("end_date") < F.col("start_date")).alias("ends_before_start"),
    )


def update_with_touch(target: DataFrame, changes: DataFrame, keys: list[str], as_of) -> DataFrame:
    """Keyed update: matched rows take the changed columns and ``updated_at = as_of``, changed or not.

    ``changes`` has the key columns plus the columns to set; unmatched rows pass unchanged.
    """
    set_cols = [c for c in changes.columns if c not in keys]
    ch = changes.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in set_cols]).withColumn("_hit", F.lit(True))
    j = target.join(ch, keys, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    out = []
    for c in target.columns:
        if c in set_cols:
            out.append(F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).cast(target.schema[c].dataType).alias(c))
        elif c == "updated_at":
            out.append(F.when(hit, F.lit(as_of).cast("timestamp_ntz")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def dense_ids(df: DataFrame, order: str, start: int, name: str = "id") -> DataFrame:
    """Assign ``start, start+1, ...`` densely in ``order`` (unique values, as sparse as they like).

    Rows are sorted into ranges over the cluster and numbered within their range; a range begins
    where the rows of the ranges before it end. Only one count per range comes to the driver. The
    sorted rows are checkpointed, so the numbers hold when a task is run again.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # A row's generated id has the range in its upper bits and the place there in the lower 33.
    placed = df.repartitionByRange(order).sortWithinPartitions(order).withColumn("_at", F.monotonically_increasing_id())
    placed = placed.checkpoint()
    part = F.shiftright("_at", 33)
    counts = sorted(tuple(r) for r in placed.groupBy(part).count().collect())
    before = itertools.accumulate((n for _, n in counts), initial=0)
    offsets = df.sparkSession.createDataFrame([(p, n) for (p, _), n in zip(counts, before)], "_part bigint, _off bigint")
    place = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = placed.join(F.broadcast(offsets), part == F.col("_part"))  # one row per range
    return numbered.withColumn(name, (F.lit(start) + F.col("_off") + place).cast("bigint")).drop("_at", "_part", "_off")


def insert_with_defaults(target: DataFrame, batch: DataFrame, order: str, defaults: dict, as_of) -> DataFrame:
    """Rows inserted from ``batch`` with new dense ids after the greatest existing id, defaults filled.

    ``batch`` carries ``order`` (the source ordering); columns of ``target`` it
    lacks are filled from ``defaults`` (``created_at`` / ``updated_at`` default to ``as_of``).
    """
    start = target.agg(F.coalesce(F.max("id"), F.lit(0)) + 1).first()[0]
    rows = dense_ids(batch, order, start)
    out = []
    for field in target.schema.fields:
        c = field.name
        if c in rows.columns:
            out.append(F.col(c).cast(field.dataType).alias(c))
        elif c in defaults:
            out.append(F.lit(defaults[c]).cast(field.dataType).alias(c))
        elif c in ("created_at", "updated_at"):
            out.append(F.lit(as_of).cast(field.dataType).alias(c))
        else:
            out.append(F.lit(None).cast(field.dataType).alias(c))
    return rows.select(*out)


def strategy_with_params(strategies: DataFrame, params: DataFrame) -> DataFrame:
    """Each parameter set with its strategy (inner join on strategy id)."""
    s = strategies.select(F.col("id").alias("_sid"), F.col("name").alias("strategy_name"), "capital_required")
    j = params.join(s, params["strategy_id"] == s["_sid"], "inner")
    return j.select(
        F.col("id").alias("params_id"),
        "strategy_id",
        "strategy_name",
        F.col("name").alias("params_name"),
        "script_name",
        "start_time",
        "end_time",
        "target",
        "stop_loss",
        "capital_required",
    )


def active_subscriptions(actions: DataFrame) -> DataFrame:
    """Instruments each client is subscribed to at the end of the log, with the time of that action."""
    key = ["client_id", "exchange_segment", "exchange_instrument_id"]
    latest = actions.groupBy(*key).agg(
        F.max_by(F.struct("action", "action_ts"), F.struct("action_ts", "action_id")).alias("_a")
    )
    return latest.filter(F.col("_a.action") == "subscribe").select(*key, F.col("_a.action_ts").alias("since"))


def strategy_scorecard(strategies: DataFrame, subscribers: DataFrame, runs: DataFrame, as_of="2024-03-01") -> DataFrame:
    """Per strategy: subscribers active on ``as_of``, live runs and live profit (zeros when none).

    ``runs`` is :func:`tickspark.operators.positions.run_pnl`.
    """
    day = F.lit(as_of).cast("date")
    active = subscribers.filter(
        (F.col("is_active") == "Y")
        & (F.col("start_date") <= day)
        & (F.col("end_date").isNull() | (F.col("end_date") >= day))
    ).groupBy("strategy_id").agg(F.count(F.lit(1)).alias("_subs"))
    live = runs.filter(F.col("deployment_type") == "LIVE").groupBy("strategy_id").agg(
        F.count(F.lit(1)).alias("_runs"), F.sum("pnl").alias("_pnl")
    )
    s = strategies.select(F.col("id").alias("strategy_id"), "name")
    j = s.join(active, "strategy_id", "left").join(live, "strategy_id", "left")
    return j.select(
        "strategy_id",
        "name",
        F.coalesce("_subs", F.lit(0)).cast("bigint").alias("active_subscribers"),
        F.coalesce("_runs", F.lit(0)).cast("bigint").alias("runs"),
        F.coalesce("_pnl", F.lit(0)).cast("decimal(22,1)").alias("live_pnl"),
    )


def offending_rows(tables: dict[str, tuple[DataFrame, list[str]]], orphan_rows: DataFrame) -> DataFrame:
    """(table_name, check, row, copies): the rows that break a rule, as JSON text, each different row once per rule.

    ``tables`` maps a name to (DataFrame, key columns). Rules: ``repeated_rows`` (the whole row occurs
    more than once), ``key_repeats`` (its non-null key does) and ``orphans`` (``orphan_rows``, under the
    child table). Both repeat rules rest on one grouping of a table's rows.
    """
    found = []
    for name, (df, keys) in tables.items():
        counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        non_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        repeated = counted.filter(non_null).groupBy(*keys).agg(F.sum("copies").alias("_kn")).filter(F.col("_kn") > 1)
        judged = counted.join(repeated, keys, "left").withColumn("check", F.explode(F.array_compact(F.array(
            F.when(F.col("copies") > 1, F.lit("repeated_rows")), F.when(F.col("_kn").isNotNull(), F.lit("key_repeats"))))))
        found.append(judged.select(F.lit(name).alias("table_name"), "check", F.to_json(F.struct(*df.columns)).alias("row"), "copies"))
    found.append(orphan_rows.select(F.col("child_table").alias("table_name"), F.lit("orphans").alias("check"),
                                    F.to_json(F.struct(*orphan_rows.columns)).alias("row"), F.lit(1).cast("bigint").alias("copies")))
    return reduce(DataFrame.unionByName, found)


def audit_findings(tables: dict[str, tuple[DataFrame, list[str]]], offenders: DataFrame) -> DataFrame:
    """(table_name, check, value) of every table and rule, with 0 where nothing was found.

    Checks: ``rows``; ``repeated_rows`` (rows minus distinct rows), ``key_repeats`` (rows whose key occurs more
    than once) and ``orphans``, all from the stored :func:`offending_rows`.
    """
    checks = [(t, c) for t in tables for c in ("repeated_rows", "key_repeats")]
    checks += [(t, "orphans") for t in ("strategy_params", "subscribers", "positions") if t in tables]
    expected = offenders.sparkSession.createDataFrame(checks, "table_name string, check string")
    surplus = F.col("copies") - (F.col("check") == "repeated_rows").cast("bigint")
    values = offenders.groupBy("table_name", "check").agg(F.sum(surplus).alias("value"))
    found = expected.join(values, ["table_name", "check"], "left").select("table_name", "check", F.coalesce("value", F.lit(0)).cast("bigint").alias("value"))
    rows = table_counts({name: df for name, (df, _) in tables.items()})
    return rows.select("table_name", F.lit("rows").alias("check"), F.col("rows").alias("value")).unionByName(found)


# DuckDB statements of what these queries return, over views named after the tables.
TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}"
    for t in ("quote_log", "master_dumps", "option_bars", "order_events", "positions", "subscribers", "strategies",
              "strategy_params", "report_lines", "subscription_actions", "products", "inventory")
)

FK_ORPHANS_SQL = """
SELECT 'strategy_params' AS child_table, 'strategy_id' AS fk_column, id AS child_id, strategy_id AS fk_value
FROM strategy_params WHERE strategy_id IS NOT NULL AND strategy_id NOT IN (SELECT id FROM strategies WHERE id IS NOT NULL)
UNION ALL
SELECT 'subscribers', 'strategy_id', id, strategy_id
FROM subscribers WHERE strategy_id IS NOT NULL AND strategy_id NOT IN (SELECT id FROM strategies WHERE id IS NOT NULL)
UNION ALL
SELECT 'positions', 'strategy_id', id, strategy_id
FROM positions WHERE strategy_id IS NOT NULL AND strategy_id NOT IN (SELECT id FROM strategies WHERE id IS NOT NULL)
UNION ALL
SELECT 'positions', 'order_id', id, order_id
FROM positions WHERE order_id IS NOT NULL
  AND order_id NOT IN (SELECT app_order_id FROM order_events WHERE app_order_id IS NOT NULL)
"""

SUBSCRIPTION_TERM_SQL = """
SELECT id, start_date, end_date, CAST(start_date + INTERVAL 30 DAY AS DATE) AS term_end,
       CASE WHEN end_date IS NULL THEN NULL ELSE end_date = CAST(start_date + INTERVAL 30 DAY AS DATE) END AS matches,
       end_date < start_date AS ends_before_start
FROM subscribers
"""

STRATEGY_WITH_PARAMS_SQL = """
SELECT p.id AS params_id, p.strategy_id, s.name AS strategy_name, p.name AS params_name, p.script_name,
       p.start_time, p.end_time, p.target, p.stop_loss, s.capital_required
FROM strategy_params p JOIN strategies s ON p.strategy_id = s.id
"""

ACTIVE_SUBSCRIPTIONS_SQL = """
SELECT client_id, exchange_segment, exchange_instrument_id, action_ts AS since
FROM (SELECT *, row_number() OVER (PARTITION BY client_id, exchange_segment, exchange_instrument_id
                                   ORDER BY action_ts DESC, action_id DESC) AS rn
      FROM subscription_actions)
WHERE rn = 1 AND action = 'subscribe'
"""


def strategy_scorecard_sql() -> str:
    """DuckDB statement of the strategy scorecard on 2024-03-01."""
    from tickspark.operators.positions import RUN_PNL_SQL

    return f"""
WITH runs AS ({RUN_PNL_SQL}),
subs AS (SELECT strategy_id, count(*) AS n FROM subscribers
         WHERE is_active = 'Y' AND start_date <= DATE '2024-03-01'
           AND (end_date IS NULL OR end_date >= DATE '2024-03-01') GROUP BY 1),
live AS (SELECT strategy_id, count(*) AS runs, sum(pnl) AS pnl FROM runs WHERE deployment_type = 'LIVE' GROUP BY 1)
SELECT s.id AS strategy_id, s.name, coalesce(subs.n, 0) AS active_subscribers, coalesce(live.runs, 0) AS runs,
       CAST(coalesce(live.pnl, 0) AS DECIMAL(22,1)) AS live_pnl
FROM strategies s LEFT JOIN subs ON s.id = subs.strategy_id LEFT JOIN live ON s.id = live.strategy_id
"""


def _rule_sql(table: str, rules) -> str:
    parts = []
    for column, kind, limit in rules:
        name = _rule_name(column, kind, limit)
        cond = {"not_null": f"{column} IS NULL", "max_length": f"length({column}) > {limit}",
                "abs_below": f"abs({column}) >= {limit}"}[kind]
        parts.append(f"SELECT '{table}' AS table_name, id, '{name}' AS rule FROM {table} WHERE {cond}")
    return " UNION ALL ".join(parts)


CONSTRAINT_VIOLATIONS_SQL = (
    _rule_sql("subscribers", SUBSCRIBER_RULES) + " UNION ALL " + _rule_sql("positions", POSITION_RULES)
)


STRATEGY_SCORECARD_SQL = strategy_scorecard_sql()
