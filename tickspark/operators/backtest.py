"""Option-strategy backtest over stored bars and index ticks.

A strategy is a set of legs (``legs`` table: strategy, leg, index, option type,
side, lots, entry and exit time, stop and target percent). Every
(strategy, day, leg) is evaluated in one job:

* entry: spot at entry time (as-of join on index ticks), ATM strike, weekly
  expiry, the contract from the master and the bar close at entry time;
* exit: the first bar reaching the stop (or target), else the close at exit time;
* profit per leg and day, intraday mark-to-market, and day context (gap,
  previous-day breakout, spot change).

Bars are first cut to the contracts and days that the legs trade and put
together as one row per contract and day, so that a leg meets a single row and
the rest of the bar history is neither grouped nor shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickspark.functions.calendar import (
    atm,
    coming_thursday,
    last_thursday_of_month,
    on_or_after,
    strike_step_for_spot_id,
)

PRICE = "decimal(12,2)"
MONEY = "decimal(18,2)"
# Time of day with its fraction, so that a reading just after a limit is beyond it.
MICROS = "HH:mm:ss.SSSSSS"

# The sample short straddle of the exported report: BANKNIFTY, sell one lot of the
# ATM weekly PE (leg 1) and CE (leg 2) at 13:00, 30% stop per leg, exit at 14:55.
DEFAULT_LEGS = [
    ("short_straddle", 1, "BANKNIFTY", 990002, 4, "SELL", 1, "13:00:00", "14:55:00", 30.0, None),
    ("short_straddle", 2, "BANKNIFTY", 990002, 3, "SELL", 1, "13:00:00", "14:55:00", 30.0, None),
]
LEGS_SCHEMA = (
    "strategy string, leg int, underlying string, spot_id bigint, option_type int, side string, lots int, "
    "entry_time string, exit_time string, stop_pct double, target_pct double"
)


def legs_table(spark: SparkSession, legs=None) -> DataFrame:
    """The leg configuration as a small DataFrame (one row per strategy leg)."""
    return spark.createDataFrame(legs or DEFAULT_LEGS, LEGS_SCHEMA)


DEFAULT_EXIT_TIME = "15:05:00"  # a parameter set without an end time exits here


def parameter_sets(params: DataFrame, strategies: DataFrame) -> DataFrame:
    """(params_id, strategy, underlying, starts, exit_time, stop_pct, target_pct) of every stored parameter set.

    The index is the first word NIFTY or BANKNIFTY in the strategy's name, null without one;
    ``starts`` holds the distinct start times of ``'13:00:00'`` or ``'{09:20:00,13:00:00}'``.
    """
    names = strategies.groupBy(F.col("id").alias("strategy_id")).agg(F.min("name").alias("_sname"))
    underlying = F.nullif(F.regexp_extract(F.upper("_sname"), r"(?<![A-Z0-9])(BANKNIFTY|NIFTY)(?![A-Z0-9])", 1), F.lit(""))
    times = F.split(F.coalesce(F.regexp_replace("start_time", r"[{}\s]", ""), F.lit("")), ",")
    return params.join(names, "strategy_id", "left").select(
        F.col("id").alias("params_id"), F.concat_ws("@", F.col("id").cast("string"), "name").alias("strategy"),
        underlying.alias("underlying"), F.array_sort(F.array_distinct(F.filter(times, lambda x: x != ""))).alias("starts"),
        F.coalesce(F.col("end_time"), F.lit(DEFAULT_EXIT_TIME)).alias("exit_time"),
        F.col("stop_loss").cast("double").alias("stop_pct"), F.col("target").cast("double").alias("target_pct"),
    ).distinct()


def legs_from_sets(sets: DataFrame) -> DataFrame:
    """A short-straddle leg table for :func:`parameter_sets`.

    At each start time a set sells the ATM weekly PE and CE of its index (legs 1 and 2 at the
    first time, 3 and 4 at the second, and so on) and exits at its end time with its stop and
    target percents. A set without an index or a start time has no legs.
    """
    at = sets.where("underlying is not null").select("*", F.posexplode("starts").alias("_n", "entry_time"))
    legs = F.array(F.struct((2 * F.col("_n") + 1).alias("leg"), F.lit(4).alias("option_type")),
                   F.struct((2 * F.col("_n") + 2).alias("leg"), F.lit(3).alias("option_type")))
    spot = F.when(F.col("underlying") == "NIFTY", F.lit(990001)).otherwise(F.lit(990002)).cast("bigint")
    return at.select("*", F.inline(legs)).select(
        "strategy", "leg", "underlying", spot.alias("spot_id"), "option_type", F.lit("SELL").alias("side"),
        F.lit(1).alias("lots"), "entry_time", "exit_time", "stop_pct", "target_pct",
    )


def sets_without_entry(sets: DataFrame, entries: DataFrame) -> DataFrame:
    """(strategy, underlying, reason) of the parameter sets that never entered a leg."""
    seen = entries.groupBy("strategy").agg(
        F.max(F.col("name").isNotNull()).alias("_listed"), F.max(F.col("entry_price").isNotNull()).alias("_priced")
    )
    reason = (
        F.when(F.col("underlying").isNull(), F.lit("no index in the strategy's name"))
        .when(F.size("starts") == 0, F.lit("no start time"))
        .when(F.col("_listed").isNull(), F.lit("no index reading before the start time"))
        .when(~F.col("_listed"), F.lit("contract not listed"))
        .when(~F.col("_priced"), F.lit("no bar at the start time"))
    )
    return sets.join(seen, "strategy", "left").select("strategy", "underlying", reason.alias("reason")).where("reason is not null")


def _at(date_col, time_text) -> F.Column:
    """Timestamp of ``time_text`` (HH:mm:ss) on ``date_col``."""
    t = F.col(time_text) if isinstance(time_text, str) and not time_text[:1].isdigit() else F.lit(time_text)
    return F.to_timestamp_ntz(F.concat(F.col(date_col).cast("string"), F.lit(" "), t))


def atm_strike(index_ticks: DataFrame) -> DataFrame:
    """ATM strike of every index reading (NIFTY 50 step 50, NIFTY BANK step 100; others null)."""
    step = strike_step_for_spot_id("exchange_instrument_id")
    return index_ticks.select(
        "msg_id", "pos", "exchange_instrument_id", "price", atm(F.col("price"), step).alias("atm")
    )


def _listed_flag(df: DataFrame, listed: DataFrame, day: str, out: str) -> DataFrame:
    lst = listed.select(F.col("underlying").alias("_u"), F.col("expiry").alias("_e")).distinct().withColumn(
        out, F.lit(True)
    )
    j = df.join(lst, (df["underlying"] == lst["_u"]) & (df[day] == lst["_e"]), "left")
    return j.withColumn(out, F.coalesce(F.col(out), F.lit(False))).drop("_u", "_e")


def weekly_expiry(dates: DataFrame, listed: DataFrame) -> DataFrame:
    """(underlying, date) -> the coming Thursday if listed, else the Wednesday on or after the date.

    The Wednesday fallback is not checked against the list (after an unlisted
    Thursday it is next week's); ``is_listed`` says whether the result is listed.
    """
    d = dates.withColumn("_thu", coming_thursday("date"))
    d = _listed_flag(d, listed, "_thu", "_thu_listed")
    d = d.withColumn("expiry", F.when(F.col("_thu_listed"), F.col("_thu")).otherwise(on_or_after("date", "Wed")))
    d = _listed_flag(d, listed, "expiry", "is_listed")
    return d.select("underlying", "date", "expiry", "is_listed")


def monthly_expiry(dates: DataFrame, listed: DataFrame) -> DataFrame:
    """(underlying, date) -> last Thursday of the month holding the coming Thursday if listed, else the day before."""
    d = dates.withColumn("_last", last_thursday_of_month(coming_thursday("date")))
    d = _listed_flag(d, listed, "_last", "_last_listed")
    d = d.withColumn("expiry", F.when(F.col("_last_listed"), F.col("_last")).otherwise(F.date_sub("_last", 1)))
    d = _listed_flag(d, listed, "expiry", "is_listed")
    return d.select("underlying", "date", "expiry", "is_listed")


def index_dates(bars: DataFrame, underlyings=("NIFTY", "BANKNIFTY")) -> DataFrame:
    """Every distinct bar date paired with each index underlying."""
    days = bars.select(F.to_date("datetime").alias("date")).distinct()
    return days.select(F.explode(F.array(*[F.lit(u) for u in underlyings])).alias("underlying"), "date")


def contract_table(master: DataFrame) -> DataFrame:
    """Index option contracts keyed by (underlying, strike, expiry date, type): description and lot size.

    The latest snapshot wins, then the lowest id.
    """
    m = master.filter((F.col("series") == "OPTIDX") & F.col("strike_price").isNotNull())
    return m.groupBy(
        F.col("name").alias("underlying"),
        F.col("strike_price").cast("bigint").alias("strike"),
        F.to_date("contract_expiration").alias("expiry"),
        "option_type",
    ).agg(
        F.max_by(
            F.struct(F.col("description").alias("contract"), "lot_size"),
            F.struct(F.col("snapshot_date"), -F.col("exchange_instrument_id")),
        ).alias("_c")
    )


def collapsed_bars(bars: DataFrame) -> DataFrame:
    """One bar per (name, datetime): repeats collapse to the greatest high, low and close."""
    return bars.groupBy("name", "datetime").agg(
        F.max("high").cast(PRICE).alias("high"),
        F.max("low").cast(PRICE).alias("low"),
        F.max("close").cast(PRICE).alias("close"),
    ).withColumn("date", F.to_date("datetime"))


def leg_contracts(index_ticks: DataFrame, master: DataFrame, listed: DataFrame, legs: DataFrame) -> DataFrame:
    """Per (strategy, date, leg): spot at entry, ATM strike, weekly expiry, contract name and lot size.

    Days are the dates with a reading of the leg's index. The spot is the latest
    reading at or before entry time that day (ties: greatest msg_id, pos); days
    without one give no rows. Each reading counts for the next entry time only, so
    the ticks are reduced in one aggregate, to a row for each day and entry time.
    """
    times = legs.groupBy("spot_id").agg(F.array_sort(F.collect_set("entry_time")).alias("_times"))
    ticks = index_ticks.select(
        F.col("exchange_instrument_id").alias("spot_id"), F.to_date("exchange_time").alias("date"),
        F.date_format("exchange_time", MICROS).alias("_t"), F.struct("exchange_time", "msg_id", "pos", "price").alias("_reading"),
    ).join(times, "spot_id")
    upto = F.get(F.filter("_times", lambda x: F.concat(x, F.lit(".000000")) >= F.col("_t")), F.lit(0))
    latest = ticks.withColumn("_upto", upto).where("_upto is not null").groupBy("spot_id", "date", "_upto").agg(
        F.max("_reading").alias("_reading"))
    days = latest.groupBy("spot_id", "date").agg(F.collect_list(F.struct("_upto", "_reading")).alias("_readings"))
    before = F.filter("_readings", lambda r: r["_upto"] <= F.col("entry_time"))
    spot = days.join(legs, "spot_id").withColumn("spot", F.array_max(F.transform(before, lambda r: r["_reading"]))["price"].cast(PRICE))
    spot = spot.where("spot is not null").withColumn("strike", atm(F.col("spot"), strike_step_for_spot_id("spot_id")))
    exp = weekly_expiry(spot.select("underlying", "date").distinct(), listed).select("underlying", "date", "expiry")
    e = spot.join(exp, ["underlying", "date"], "left")
    return e.join(contract_table(master), ["underlying", "strike", "expiry", "option_type"], "left").select(
        "strategy", "date", "leg", "underlying", "side", "lots", "entry_time", "exit_time", "stop_pct",
        "target_pct", "spot", "strike", "expiry", "option_type", F.col("_c.contract").alias("name"),
        F.col("_c.lot_size").alias("lot_size"),
    )


def contract_days(bars: DataFrame, contracts: DataFrame) -> DataFrame:
    """(name, date, bars): each contract and day of ``contracts``, its bars in order of time, one for each time."""
    wanted = contracts.where("name is not null").select("name", "date").distinct()
    traded = bars.withColumn("date", F.to_date("datetime")).join(wanted, ["name", "date"], "left_semi")
    return collapsed_bars(traded).groupBy("name", "date").agg(
        F.array_sort(F.collect_list(F.struct("datetime", "high", "low", "close"))).alias("bars")
    )


def leg_entries(contracts: DataFrame, days: DataFrame) -> DataFrame:
    """``contracts`` with each leg's entry price: the close of its contract's bar at entry time, else null."""
    at_entry = F.filter("bars", lambda b: b["datetime"] == _at("date", "entry_time"))
    return contracts.join(days, ["name", "date"], "left").select(
        *contracts.columns, F.get(at_entry, F.lit(0))["close"].alias("entry_price")
    )


def _pct(c: str) -> F.Column:
    return F.col(c).cast("decimal(9,4)") / F.lit(100)


def leg_exits(entries: DataFrame, days: DataFrame) -> DataFrame:
    """Exit of every entered leg: at its stop on the first bar reaching it, else at the exit-time close.

    For a sold leg the stop is entry * (1 + stop%) and the target entry * (1 - target%);
    for a bought leg the reverse. Levels round half up to 2 places; if a bar
    reaches both, the stop wins. Legs exit independently.
    """
    e = entries.filter(F.col("entry_price").isNotNull())
    sell = F.col("side") == "SELL"
    stop = F.when(sell, F.col("entry_price") * (F.lit(1) + _pct("stop_pct"))).otherwise(
        F.col("entry_price") * (F.lit(1) - _pct("stop_pct")))
    target = F.when(sell, F.col("entry_price") * (F.lit(1) - _pct("target_pct"))).otherwise(
        F.col("entry_price") * (F.lit(1) + _pct("target_pct")))
    e = e.withColumn("stop", F.round(stop, 2).cast(PRICE)).withColumn("target", F.round(target, 2).cast(PRICE))
    e = e.withColumn("_entry_ts", _at("date", "entry_time")).withColumn("_exit_ts", _at("date", "exit_time"))
    held = F.filter("bars", lambda b: (b["datetime"] >= F.col("_entry_ts")) & (b["datetime"] <= F.col("_exit_ts")))
    x = e.join(days, ["name", "date"], "left").withColumn("_held", held)

    def first(hit) -> F.Column:
        """Time of the first bar after entry for which ``hit`` holds."""
        return F.get(F.filter("_held", lambda b: (b["datetime"] > F.col("_entry_ts")) & hit(b)), F.lit(0))["datetime"]

    x = x.withColumns({
        "_stop_t": first(lambda b: F.when(sell, b["high"] >= F.col("stop")).otherwise(b["low"] <= F.col("stop"))),
        "_target_t": first(lambda b: F.when(sell, b["low"] <= F.col("target")).otherwise(b["high"] >= F.col("target"))),
        "_last": F.get("_held", F.size("_held") - 1),
    })
    stop_first = F.col("_stop_t").isNotNull() & (F.col("_target_t").isNull() | (F.col("_stop_t") <= F.col("_target_t")))
    target_first = F.col("_target_t").isNotNull() & ~stop_first
    exit_price = F.when(stop_first, F.col("stop")).when(target_first, F.col("target")).otherwise(F.col("_last.close"))
    exit_time = F.when(stop_first, F.col("_stop_t")).when(target_first, F.col("_target_t")).otherwise(
        F.col("_last.datetime"))
    return x.select(
        "strategy", "date", "leg", "name", "side", "lots", "lot_size", "entry_price", "stop",
        exit_price.cast(PRICE).alias("exit_price"), exit_time.alias("exit_time"),
        (stop_first | target_first).alias("stopped"),
    )


def leg_pnl(exits: DataFrame) -> DataFrame:
    """Profit per leg: (entry - exit) for a sold leg, (exit - entry) for a bought one, times lots * lot size."""
    sign = F.when(F.col("side") == "SELL", F.lit(1)).otherwise(F.lit(-1))
    pnl = (F.col("entry_price") - F.col("exit_price")) * sign * F.col("lots") * F.col("lot_size")
    return exits.withColumn("leg_pnl", pnl.cast(MONEY))


def day_pnl(exits: DataFrame) -> DataFrame:
    """Profit per (strategy, date): sum of its legs, with the count of exited and stopped legs."""
    legs = leg_pnl(exits).filter(F.col("exit_price").isNotNull())
    return legs.groupBy("strategy", "date").agg(
        F.sum("leg_pnl").cast(MONEY).alias("day_pnl"),
        F.count(F.lit(1)).cast("int").alias("legs"),
        F.count(F.when(F.col("stopped"), F.lit(1))).cast("int").alias("stopped_legs"),
    )


def report_days(exits: DataFrame) -> DataFrame:
    """Backtest day profits in the exported report's shape: profit truncated toward zero, legs and stops.

    ``report_id`` is a hash of the strategy, so the report metrics
    (:mod:`tickspark.operators.reports`) run on backtests unchanged.
    """
    return day_pnl(exits).select(
        F.xxhash64("strategy").alias("report_id"), "strategy", "date", F.col("day_pnl").cast("bigint").alias("profit"),
        "legs", "stopped_legs",
    )


def walk_forward(days: DataFrame, sets: DataFrame) -> DataFrame:
    """Each month, every strategy's best parameter set of the month before, and what that choice then earned.

    ``days`` has (params_id, date, profit), ``sets`` the strategy_id of each params_id. A set's result for a
    month is the sum over its dates; of equal results the lowest params_id is chosen. Only the month
    before decides, and a month counts if any set of the strategy has a result in it.
    """
    month = F.trunc("date", "month")
    results = days.groupBy("params_id", month.alias("month")).agg(F.sum("profit").cast("bigint").alias("profit"))
    results = results.join(sets.select("params_id", "strategy_id").distinct(), "params_id")
    chosen = results.groupBy("strategy_id", F.add_months("month", 1).alias("month")).agg(
        F.max_by(F.struct("params_id", "profit"), F.struct(F.col("profit"), -F.col("params_id"))).alias("_c"),
        F.count(F.lit(1)).alias("candidates"),
    )
    best = results.groupBy("strategy_id", "month").agg(F.max("profit").alias("best_profit"))
    picked = chosen.join(best, ["strategy_id", "month"]).select(
        "strategy_id", "month", F.col("_c.params_id").alias("params_id"), F.col("_c.profit").alias("past_profit"), "best_profit", "candidates")
    return picked.join(results, ["strategy_id", "month", "params_id"], "left").select(
        "strategy_id", "month", "params_id", "past_profit", "profit", "best_profit", "candidates")


def intraday_mtm(exits: DataFrame, entries: DataFrame, days: DataFrame, step_minutes: int = 1) -> DataFrame:
    """Best and worst combined mark-to-market of each day's legs, every ``step_minutes`` from entry to exit.

    A leg is marked at its latest bar close at or before that time (0 before its
    first bar) and frozen at its exit price from its stop or target time on. A leg has
    a row for each step of its session, so the per-leg window is bounded.
    """
    x = leg_pnl(exits).filter(F.col("exit_price").isNotNull())
    cfg = entries.select("strategy", "date", "leg", _at("date", "entry_time").alias("_from"), _at("date", "exit_time").alias("_to"))
    x = x.join(cfg, ["strategy", "date", "leg"]).join(days, ["name", "date"])
    step = F.make_dt_interval(mins=F.lit(step_minutes))

    def mark(b) -> F.Column:
        """A bar's close at the first step that is not before it."""
        steps = F.ceil(F.timestamp_diff("MICROSECOND", F.col("_from"), b["datetime"]) / F.lit(step_minutes * 60_000_000))
        t = F.col("_from") + F.make_dt_interval(mins=(steps * step_minutes).cast("int"))
        return F.struct(t.alias("t"), b["datetime"].alias("at"), b["close"].alias("close"))

    none = F.struct(F.lit(None).cast("timestamp_ntz").alias("at"), F.lit(None).cast(PRICE).alias("close"))
    grid = F.transform(F.sequence("_from", "_to", step), lambda t: F.struct(t.alias("t"), none["at"].alias("at"), none["close"].alias("close")))
    marks = F.transform(F.filter("bars", lambda b: (b["datetime"] >= F.col("_from")) & (b["datetime"] <= F.col("_to"))), mark)
    leg = ["strategy", "date", "leg", "side", "lots", "lot_size", "entry_price", "exit_price", "exit_time", "stopped"]
    g = x.select(*leg, "_to", F.inline(F.concat(grid, marks))).where("t <= _to").groupBy(*leg, "t").agg(
        F.max_by("close", "at").alias("_close"))
    w = Window.partitionBy("strategy", "date", "leg").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    g = g.withColumn("_p", F.last("_close", ignorenulls=True).over(w))
    frozen = F.col("stopped") & (F.col("t") >= F.col("exit_time"))
    p = F.when(frozen, F.col("exit_price")).otherwise(F.col("_p"))
    sign = F.when(F.col("side") == "SELL", F.lit(1)).otherwise(F.lit(-1))
    value = F.coalesce((F.col("entry_price") - p) * sign * F.col("lots") * F.col("lot_size"), F.lit(0))
    per_t = g.groupBy("strategy", "date", "t").agg(F.sum(value).alias("_mtm"))
    return per_t.groupBy("strategy", "date").agg(
        F.max("_mtm").cast(MONEY).alias("max_mtm"), F.min("_mtm").cast(MONEY).alias("min_mtm")
    )


def session_ticks(index_ticks: DataFrame, start: str = "09:15:00", end: str = "15:30:00") -> DataFrame:
    t = F.date_format("exchange_time", MICROS)
    return index_ticks.filter((t >= F.lit(f"{start}.000000")) & (t <= F.lit(f"{end}.000000")))


def daily_index_bars(index_ticks: DataFrame) -> DataFrame:
    """Per (index, date): first and last reading (ties by msg_id, pos), high and low."""
    first_key = F.struct("exchange_time", "msg_id", "pos")
    return index_ticks.groupBy("exchange_instrument_id", F.to_date("exchange_time").alias("date")).agg(
        F.min_by("price", first_key).alias("open"),
        F.max_by("price", first_key).alias("close"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
    )


def _with_previous(daily: DataFrame) -> DataFrame:
    """Previous trading date's close, high and low per index (one row per date, bounded window)."""
    w = Window.partitionBy("exchange_instrument_id").orderBy("date")
    return (
        daily.withColumn("prev_close", F.lag("close").over(w))
        .withColumn("pdh", F.lag("high").over(w))
        .withColumn("pdl", F.lag("low").over(w))
    )


def opening_gap(index_ticks: DataFrame) -> DataFrame:
    """Day open minus the previous trading date's close, in points and percent (session readings only)."""
    d = _with_previous(daily_index_bars(session_ticks(index_ticks)))
    gap = F.col("open") - F.col("prev_close")
    pct = F.round(gap / F.col("prev_close") * F.lit(100), 2)
    return d.select(
        "exchange_instrument_id", "date", F.col("open").cast(PRICE).alias("open"),
        F.col("prev_close").cast(PRICE).alias("prev_close"), gap.cast(PRICE).alias("gap"),
        pct.cast(PRICE).alias("gap_pct"),
    )


def prev_day_breakout(index_ticks: DataFrame) -> DataFrame:
    """Whether the day opens above the previous day's high, below its low, or inside ('-')."""
    d = _with_previous(daily_index_bars(session_ticks(index_ticks)))
    flag = (
        F.when(F.col("open") > F.col("pdh"), F.lit("Day Open > PDH"))
        .when(F.col("open") < F.col("pdl"), F.lit("Day Open < PDL"))
        .otherwise(F.lit("-"))
    )
    return d.select(
        "exchange_instrument_id", "date", F.col("open").cast(PRICE).alias("open"),
        F.col("pdh").cast(PRICE).alias("pdh"), F.col("pdl").cast(PRICE).alias("pdl"), flag.alias("flag"),
    )


def day_context(index_ticks: DataFrame) -> DataFrame:
    """Opening gap and previous-day breakout flag per (index, date), from one daily summary."""
    d = _with_previous(daily_index_bars(session_ticks(index_ticks)))
    gap = F.col("open") - F.col("prev_close")
    flag = (
        F.when(F.col("open") > F.col("pdh"), F.lit("Day Open > PDH"))
        .when(F.col("open") < F.col("pdl"), F.lit("Day Open < PDL"))
        .otherwise(F.lit("-"))
    )
    return d.select(
        "exchange_instrument_id", "date", gap.cast(PRICE).alias("gap"),
        F.round(gap / F.col("prev_close") * F.lit(100), 2).cast(PRICE).alias("gap_pct"), flag.alias("flag"),
    )


def session_change(index_ticks: DataFrame, entry: str = "13:00:00", exit: str = "14:55:00") -> DataFrame:
    """Index level at entry and exit time each day (latest reading at or before) and the change."""
    t = F.date_format("exchange_time", MICROS)
    key = F.struct("exchange_time", "msg_id", "pos")
    d = index_ticks.groupBy("exchange_instrument_id", F.to_date("exchange_time").alias("date")).agg(
        F.max_by("price", F.when(t <= F.lit(f"{entry}.000000"), key)).alias("spot_entry"),
        F.max_by("price", F.when(t <= F.lit(f"{exit}.000000"), key)).alias("spot_exit"),
    )
    return d.select(
        "exchange_instrument_id", "date", F.col("spot_entry").cast(PRICE), F.col("spot_exit").cast(PRICE),
        (F.col("spot_exit") - F.col("spot_entry")).cast(PRICE).alias("change"),
    )


def short_straddle_backtest(entries: DataFrame, exits: DataFrame, index_ticks: DataFrame) -> DataFrame:
    """Report-style rows per (strategy, date, leg): contract, entry, exit, stop time, leg and day profit,
    with the day's spot change and opening context."""
    legs = leg_pnl(exits)
    days = day_pnl(exits).withColumnRenamed("legs", "day_legs")
    ctx = day_context(index_ticks).withColumnRenamed("exchange_instrument_id", "spot_id")
    e = entries.select("strategy", "date", "leg", "underlying", "entry_time", "spot", "strike", "expiry", "option_type")
    spot_ids = index_ticks.select(F.col("exchange_instrument_id").alias("spot_id")).distinct()
    out = (
        legs.join(e, ["strategy", "date", "leg"], "left")
        .join(days, ["strategy", "date"], "left")
    )
    out = out.withColumn(
        "spot_id",
        F.when(F.col("underlying") == "BANKNIFTY", F.lit(990002)).when(F.col("underlying") == "NIFTY", F.lit(990001))
        .when(F.col("underlying") == "FINNIFTY", F.lit(990003)).cast("bigint"),
    ).join(spot_ids, "spot_id", "left_semi")
    out = out.join(ctx, ["spot_id", "date"], "left")
    return out.select(
        "strategy", "date", "leg", "underlying", "expiry", "strike",
        F.when(F.col("option_type") == 3, F.lit("CE")).when(F.col("option_type") == 4, F.lit("PE")).alias("option_type"),
        "name", "spot", "entry_time", "entry_price", "stop", "exit_price", "exit_time", "stopped", "leg_pnl", "day_pnl",
        "stopped_legs", "gap", "gap_pct", "flag",
    )


# DuckDB statements of what these queries return, over views named after the tables.
def _index_ticks_sql() -> str:
    from tickspark.sources.quotes import QUOTE_PARSE_SQL

    return f"SELECT * FROM ({QUOTE_PARSE_SQL}) WHERE message_code = 1504 AND price IS NOT NULL"


ATM_STRIKE_SQL = f"""
SELECT msg_id, pos, exchange_instrument_id, price,
       CAST(round_even(price / step, 0) * step AS BIGINT) AS atm
FROM (SELECT *, CASE exchange_instrument_id WHEN 990001 THEN 50 WHEN 990002 THEN 100 END AS step
      FROM ({_index_ticks_sql()}))
"""

SESSION_CHANGE_SQL = f"""
SELECT exchange_instrument_id, date, spot_entry, spot_exit, CAST(spot_exit - spot_entry AS DECIMAL(12,2)) AS change
FROM (SELECT exchange_instrument_id, CAST(exchange_time AS DATE) AS date,
             arg_max(price, (exchange_time, msg_id, pos)) FILTER (WHERE strftime(exchange_time, '%H:%M:%S') <= '13:00:00') AS spot_entry,
             arg_max(price, (exchange_time, msg_id, pos)) FILTER (WHERE strftime(exchange_time, '%H:%M:%S') <= '14:55:00') AS spot_exit
      FROM ({_index_ticks_sql()}) GROUP BY 1, 2)
"""

_DAILY_INDEX_SQL = f"""
SELECT exchange_instrument_id, date, open, high, low, close,
       lag(close) OVER w AS prev_close, lag(high) OVER w AS pdh, lag(low) OVER w AS pdl
FROM (SELECT exchange_instrument_id, CAST(exchange_time AS DATE) AS date,
             arg_min(price, (exchange_time, msg_id, pos)) AS open, arg_max(price, (exchange_time, msg_id, pos)) AS close,
             max(price) AS high, min(price) AS low
      FROM ({_index_ticks_sql()})
      WHERE strftime(exchange_time, '%H:%M:%S') BETWEEN '09:15:00' AND '15:30:00'
      GROUP BY 1, 2)
WINDOW w AS (PARTITION BY exchange_instrument_id ORDER BY date)
"""

OPENING_GAP_SQL = f"""
SELECT exchange_instrument_id, date, open, prev_close, CAST(open - prev_close AS DECIMAL(12,2)) AS gap,
       CAST(round((open - prev_close) / prev_close * 100, 2) AS DECIMAL(12,2)) AS gap_pct
FROM ({_DAILY_INDEX_SQL})
"""

PREV_DAY_BREAKOUT_SQL = f"""
SELECT exchange_instrument_id, date, open, pdh, pdl,
       CASE WHEN open > pdh THEN 'Day Open > PDH' WHEN open < pdl THEN 'Day Open < PDL' ELSE '-' END AS flag
FROM ({_DAILY_INDEX_SQL})
"""

_LISTED_SQL = """
SELECT DISTINCT name AS underlying, CAST(contract_expiration AS DATE) AS expiry
FROM ({rows}) WHERE series = 'OPTIDX' AND contract_expiration IS NOT NULL
"""


def _expiry_sql(monthly: bool) -> str:
    from tickspark.sources.master import MASTER_ROWS_SQL

    listed = _LISTED_SQL.format(rows=MASTER_ROWS_SQL)
    thu = "(date + CAST((4 - dayofweek(date) + 7) % 7 AS INTEGER))"
    if monthly:
        last = f"(last_day({thu}) - CAST((dayofweek(last_day({thu})) - 4 + 7) % 7 AS INTEGER))"
        pick = f"CASE WHEN {last} IN (SELECT expiry FROM listed l WHERE l.underlying = d.underlying) THEN {last} ELSE {last} - 1 END"
    else:
        wed = "(date + CAST((3 - dayofweek(date) + 7) % 7 AS INTEGER))"
        pick = f"CASE WHEN {thu} IN (SELECT expiry FROM listed l WHERE l.underlying = d.underlying) THEN {thu} ELSE {wed} END"
    return f"""
WITH listed AS ({listed}),
d AS (SELECT u.underlying, b.date FROM (SELECT DISTINCT CAST(datetime AS DATE) AS date FROM option_bars) b,
      (VALUES ('NIFTY'), ('BANKNIFTY')) u(underlying)),
e AS (SELECT underlying, date, CAST({pick} AS DATE) AS expiry FROM d)
SELECT underlying, date, expiry,
       EXISTS (SELECT 1 FROM listed l WHERE l.underlying = e.underlying AND l.expiry = e.expiry) AS is_listed
FROM e
"""


WEEKLY_EXPIRY_SQL = _expiry_sql(False)
MONTHLY_EXPIRY_SQL = _expiry_sql(True)


def _leg_entries_sql() -> str:
    from tickspark.sources.master import MASTER_ROWS_SQL

    listed = _LISTED_SQL.format(rows=MASTER_ROWS_SQL)
    thu = "(s.date + CAST((4 - dayofweek(s.date) + 7) % 7 AS INTEGER))"
    wed = "(s.date + CAST((3 - dayofweek(s.date) + 7) % 7 AS INTEGER))"
    return f"""
WITH listed AS ({listed}),
spot AS (
  SELECT CAST(exchange_time AS DATE) AS date, arg_max(price, (exchange_time, msg_id, pos)) AS spot
  FROM ({_index_ticks_sql()})
  WHERE exchange_instrument_id = 990002 AND strftime(exchange_time, '%H:%M:%S') <= '13:00:00'
  GROUP BY 1),
legs AS (SELECT * FROM (VALUES (1, 4), (2, 3)) v(leg, option_type)),
e AS (
  SELECT s.date, l.leg, l.option_type, s.spot, CAST(round_even(s.spot / 100, 0) * 100 AS BIGINT) AS strike,
         CASE WHEN {thu} IN (SELECT expiry FROM listed WHERE underlying = 'BANKNIFTY') THEN {thu} ELSE {wed} END AS expiry
  FROM spot s, legs l),
c AS (
  SELECT CAST(strike_price AS BIGINT) AS strike, CAST(contract_expiration AS DATE) AS expiry, option_type,
         arg_max(description, (snapshot_date, -exchange_instrument_id)) AS name,
         arg_max(lot_size, (snapshot_date, -exchange_instrument_id)) AS lot_size
  FROM ({MASTER_ROWS_SQL}) WHERE series = 'OPTIDX' AND name = 'BANKNIFTY' AND strike_price IS NOT NULL
  GROUP BY 1, 2, 3),
b AS (SELECT name, datetime, max(close) AS close FROM option_bars GROUP BY 1, 2)
SELECT e.date, e.leg, CAST(e.spot AS DECIMAL(12,2)) AS spot, e.strike, CAST(e.expiry AS DATE) AS expiry, c.name,
       c.lot_size, CAST(b.close AS DECIMAL(12,2)) AS entry_price
FROM e LEFT JOIN c ON e.strike = c.strike AND e.expiry = c.expiry AND e.option_type = c.option_type
LEFT JOIN b ON b.name = c.name AND b.datetime = e.date + TIME '13:00:00'
"""


def _leg_exits_sql() -> str:
    return f"""
WITH e AS (SELECT *, CAST(round(entry_price * 1.30, 2) AS DECIMAL(12,2)) AS stop
           FROM ({_leg_entries_sql()}) WHERE entry_price IS NOT NULL),
b AS (SELECT name, datetime, max(high) AS high, max(close) AS close FROM option_bars GROUP BY 1, 2),
j AS (SELECT e.date, e.leg, b.datetime, b.high, b.close, e.stop FROM e JOIN b ON b.name = e.name
      AND b.datetime BETWEEN e.date + TIME '13:00:00' AND e.date + TIME '14:55:00'),
hit AS (SELECT date, leg, min(datetime) AS t FROM j WHERE datetime > date + TIME '13:00:00' AND high >= stop GROUP BY 1, 2),
last AS (SELECT date, leg, arg_max(close, datetime) AS close, max(datetime) AS t FROM j GROUP BY 1, 2)
SELECT e.date, e.leg, e.name, e.entry_price, e.stop,
       CAST(CASE WHEN hit.t IS NOT NULL THEN e.stop ELSE last.close END AS DECIMAL(12,2)) AS exit_price,
       coalesce(hit.t, last.t) AS exit_time, hit.t IS NOT NULL AS stopped
FROM e LEFT JOIN hit USING (date, leg) LEFT JOIN last USING (date, leg)
"""


def _day_pnl_sql() -> str:
    return f"""
SELECT x.date, CAST(sum((x.entry_price - x.exit_price) * n.lot_size) AS DECIMAL(18,2)) AS day_pnl,
       CAST(count(*) AS INTEGER) AS legs, CAST(count(*) FILTER (WHERE x.stopped) AS INTEGER) AS stopped_legs
FROM ({_leg_exits_sql()}) x JOIN ({_leg_entries_sql()}) n USING (date, leg)
WHERE x.exit_price IS NOT NULL
GROUP BY x.date
"""


def _intraday_mtm_sql() -> str:
    return f"""
WITH x AS (SELECT x.*, n.lot_size FROM ({_leg_exits_sql()}) x JOIN ({_leg_entries_sql()}) n USING (date, leg)
           WHERE x.exit_price IS NOT NULL),
g AS (SELECT x.*, unnest(generate_series(x.date + TIME '13:00:00', x.date + TIME '14:55:00', INTERVAL 1 MINUTE)) AS t FROM x),
b AS (SELECT name, datetime, max(close) AS close FROM option_bars GROUP BY 1, 2),
p AS (SELECT g.date, g.leg, g.t, g.entry_price, g.lot_size, g.stopped, g.exit_time, g.stop,
             (SELECT arg_max(b.close, b.datetime) FROM b WHERE b.name = g.name AND b.datetime <= g.t
                AND b.datetime >= g.date + TIME '13:00:00') AS close
      FROM g),
v AS (SELECT date, t, sum(coalesce((entry_price - CASE WHEN stopped AND t >= exit_time THEN stop ELSE close END)
                                   * lot_size, 0)) AS mtm
      FROM p GROUP BY 1, 2)
SELECT date, CAST(max(mtm) AS DECIMAL(18,2)) AS max_mtm, CAST(min(mtm) AS DECIMAL(18,2)) AS min_mtm FROM v GROUP BY 1
"""


LEG_ENTRIES_SQL = _leg_entries_sql()
LEG_EXITS_SQL = _leg_exits_sql()
DAY_PNL_SQL = _day_pnl_sql()
INTRADAY_MTM_SQL = _intraday_mtm_sql()
