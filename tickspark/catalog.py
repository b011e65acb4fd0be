"""Named jobs over a folder of stored tables: each takes (spark, table_folder) and returns a DataFrame.

These are the entry points a scheduler runs. Each reads the tables it needs
with their fixed schemas and calls the operators with their default
parameters; the operators themselves take DataFrames and parameters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.operators import backtest as BT
from tickspark.operators import bars as B
from tickspark.operators import coverage as CV
from tickspark.operators import execution as EX
from tickspark.operators import feed_health as FH
from tickspark.operators import instruments as I
from tickspark.operators import integrity as G
from tickspark.operators import option_chain as OC
from tickspark.operators import orders as O
from tickspark.operators import positions as P
from tickspark.operators import relational as R
from tickspark.operators import reports as RM
from tickspark.operators import round_trips as RT
from tickspark.operators import statements as ST
from tickspark.operators import ticks as TK
from tickspark.operators import volatility as V
from tickspark.plans import audit as AU
from tickspark.plans import history as H
from tickspark.plans import instrument_history as IH
from tickspark.plans import master_load as ML
from tickspark.plans import quote_load as QL
from tickspark.plans import report_load as RL
from tickspark.plans import universe as U
from tickspark.plans.store import new_run_id
from tickspark.session import ensure_checkpoint_dir, job_folder
from tickspark.sources import master as M
from tickspark.sources import quotes as Q
from tickspark.sources import reports as RP
from tickspark.sources.tables import Tables, table_path
from tickspark.streaming import alerts as SA
from tickspark.streaming import orders as SO
from tickspark.streaming import quotes as SQ
from tickspark.streaming.runner import read_stream, run_to_parquet

STORED_TABLES = [
    "quote_log", "master_dumps", "option_bars", "order_events", "positions", "subscribers", "strategies",
    "strategy_params", "report_lines", "subscription_actions", "products", "inventory",
]


# --- instrument master -------------------------------------------------------------------------

def master_fo_parse(spark: SparkSession, root: str) -> DataFrame:
    return M.master_fo_parse(Tables(spark, root).master_dumps)


def master_eq_parse(spark: SparkSession, root: str) -> DataFrame:
    return M.master_eq_parse(Tables(spark, root).master_dumps)


def index_option_chain(spark: SparkSession, root: str) -> DataFrame:
    return I.index_option_chain(Tables(spark, root).master_dumps)


def live_derivatives(spark: SparkSession, root: str) -> DataFrame:
    return I.live_derivatives(Tables(spark, root).master_dumps)


def equity_watchlist(spark: SparkSession, root: str) -> DataFrame:
    return I.equity_watchlist(Tables(spark, root).master_dumps)


def instrument_search(spark: SparkSession, root: str) -> DataFrame:
    return I.instrument_search(Tables(spark, root).master_dumps)


def series_list(spark: SparkSession, root: str) -> DataFrame:
    return I.series_list(Tables(spark, root).master_dumps)


def expiry_list(spark: SparkSession, root: str) -> DataFrame:
    return I.expiry_list(Tables(spark, root).master_dumps)


def option_type_list(spark: SparkSession, root: str) -> DataFrame:
    return I.option_type_list(Tables(spark, root).master_dumps)


def index_list(spark: SparkSession, root: str) -> DataFrame:
    return I.index_list(Tables(spark, root).master_dumps)


def fo_lookup(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return I.fo_lookup(I.ledger_symbols(t.positions, "instrument"), t.master_dumps)


def eq_lookup(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return I.eq_lookup(I.ledger_symbols(t.positions, "underlying"), t.master_dumps)


def instruments_by_id(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return I.instruments_by_id(t.subscription_actions, t.master_dumps)


def contract_resolve(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return I.contract_resolve(I.contract_requests(t.positions), t.master_dumps)


# --- quotes --------------------------------------------------------------------------------------

def quote_parse(spark: SparkSession, root: str) -> DataFrame:
    return Q.quote_parse(Tables(spark, root).quote_log)


def response_classify(spark: SparkSession, root: str) -> DataFrame:
    return Q.response_classify(Tables(spark, root).quote_log)


def quote_feed_health(spark: SparkSession, root: str) -> DataFrame:
    """Failures, delays and silences of each day; the log is decoded once into a narrow stored table."""
    return FH.quote_feed_health(_cut(FH.response_delays(Tables(spark, root).quote_log)))


# --- bars ----------------------------------------------------------------------------------------

def option_bars_enrich(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return B.option_bars_enrich(t.option_bars, t.master_dumps)


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return B.duplicate_rows(Tables(spark, root).option_bars)


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    return B.key_violations(Tables(spark, root).option_bars)


def bars_resample(spark: SparkSession, root: str) -> DataFrame:
    return B.bars_resample(Tables(spark, root).option_bars)


def bar_backfill_requests(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return CV.bar_backfill_requests(t.option_bars, I.listed_contracts(t.master_dumps))


def strike_bounds(spark: SparkSession, root: str) -> DataFrame:
    return B.strike_bounds(spark, Tables(spark, root).option_bars)


def strike_ladder(spark: SparkSession, root: str) -> DataFrame:
    return B.strike_ladder(B.strike_bounds(spark, Tables(spark, root).option_bars))


def ladder_filter(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    bounds = B.strike_bounds(spark, t.option_bars)
    master = M.one_per_key(M.master_rows(t.master_dumps, keep_line=True))
    kept = B.ladder_filter(master, B.strike_ladder(bounds), B.ladder_size_bound(bounds))
    return kept.select(
        "snapshot_date", "exchange_segment", "exchange_instrument_id", "instrument_type", "name", "strike_price"
    )


def preview(spark: SparkSession, root: str) -> DataFrame:
    return R.preview(Tables(spark, root).option_bars)


# --- orders --------------------------------------------------------------------------------------

def order_book(spark: SparkSession, root: str) -> DataFrame:
    return O.order_book(Tables(spark, root).order_events)


def order_history(spark: SparkSession, root: str) -> DataFrame:
    return O.order_history(Tables(spark, root).order_events)


def trade_book(spark: SparkSession, root: str) -> DataFrame:
    return O.trade_book(Tables(spark, root).order_events)


def stale_orders(spark: SparkSession, root: str) -> DataFrame:
    return O.stale_orders(Tables(spark, root).order_events)


def order_fills(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    ids = t.positions.filter(F.col("order_id").isNotNull()).select("order_id").distinct()
    return O.order_fills(ids, t.order_events)


def order_fill_tracking(spark: SparkSession, root: str) -> DataFrame:
    return O.order_fill_tracking(Tables(spark, root).order_events)


def ltp_asof(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return O.ltp_asof(O.order_requests(t.order_events), Q.priced_ticks(t.quote_log))


def execution_cost_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return EX.execution_cost_report(EX.with_arrival_price(EX.placed_orders(t.order_events), Q.quote_parse(t.quote_log)))


def page(spark: SparkSession, root: str) -> DataFrame:
    return R.page(Tables(spark, root).order_events)


# --- positions -----------------------------------------------------------------------------------

def positions_daywise(spark: SparkSession, root: str) -> DataFrame:
    return P.positions_daywise(Tables(spark, root).positions)


def positions_netwise(spark: SparkSession, root: str) -> DataFrame:
    return P.positions_netwise(Tables(spark, root).positions)


def run_pnl(spark: SparkSession, root: str) -> DataFrame:
    return P.run_pnl(Tables(spark, root).positions)


def trade_round_trips(spark: SparkSession, root: str) -> DataFrame:
    return RT.trade_round_trips(Tables(spark, root).positions)


def stop_levels(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return P.stop_levels(t.positions, t.strategy_params)


def position_mtm(spark: SparkSession, root: str, as_of: str = "2024-03-28") -> DataFrame:
    t = Tables(spark, root)
    net = P.positions_netwise(t.positions, as_of)
    ids = I.fo_lookup(I.ledger_symbols(t.positions, "instrument"), t.master_dumps)
    return P.position_mtm(net, ids, Q.priced_ticks(t.quote_log), f"{as_of} 15:30:00")


def holdings(spark: SparkSession, root: str) -> DataFrame:
    return P.holdings(Tables(spark, root).positions)


def fill_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return P.fill_reconciliation(t.positions, O.order_book(t.order_events))


# --- catalogue, accounts, integrity --------------------------------------------------------------

def price_above(spark: SparkSession, root: str) -> DataFrame:
    return R.price_above(Tables(spark, root).products)


def name_pattern(spark: SparkSession, root: str) -> DataFrame:
    return R.name_pattern(Tables(spark, root).products)


def odd_rows(spark: SparkSession, root: str) -> DataFrame:
    return R.odd_rows(Tables(spark, root).products)


def first_per_group(spark: SparkSession, root: str) -> DataFrame:
    return R.first_per_group(Tables(spark, root).products)


def inventory_products(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.inventory_products(t.products, t.inventory)


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return G.table_counts({name: getattr(t, name) for name in STORED_TABLES})


def fk_orphans(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return G.fk_orphans(t.strategies, t.strategy_params, t.subscribers, t.positions, t.order_events)


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return G.constraint_violations(t.subscribers, t.positions)


def subscription_term(spark: SparkSession, root: str) -> DataFrame:
    return G.subscription_term(Tables(spark, root).subscribers)


def strategy_with_params(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return G.strategy_with_params(t.strategies, t.strategy_params)


def active_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return G.active_subscriptions(Tables(spark, root).subscription_actions)


def strategy_scorecard(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return G.strategy_scorecard(t.strategies, t.subscribers, P.run_pnl(t.positions))


# --- backtest reports ----------------------------------------------------------------------------

def report_days_parse(spark: SparkSession, root: str) -> DataFrame:
    return RP.report_days_parse(Tables(spark, root).report_lines)


def report_summary_parse(spark: SparkSession, root: str) -> DataFrame:
    return RP.report_summary_parse(Tables(spark, root).report_lines)


def _days(spark, root):
    return RP.report_days_parse(Tables(spark, root).report_lines)


def pnl_summary(spark: SparkSession, root: str) -> DataFrame:
    return RM.pnl_summary(_days(spark, root))


def expiry_pnl(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    index = RM.report_index(RP.report_summary_parse(t.report_lines))
    return RM.expiry_pnl(_days(spark, root), index, I.listed_index_expiries(t.master_dumps))


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    return RM.max_drawdown(_days(spark, root))


def streaks(spark: SparkSession, root: str) -> DataFrame:
    return RM.streaks(_days(spark, root))


def stop_hit_histogram(spark: SparkSession, root: str) -> DataFrame:
    return RM.stop_hit_histogram(_days(spark, root))


def monthly_pnl(spark: SparkSession, root: str) -> DataFrame:
    return RM.monthly_pnl(_days(spark, root))


# --- calendar and backtest -----------------------------------------------------------------------

def atm_strike(spark: SparkSession, root: str) -> DataFrame:
    return BT.atm_strike(Q.index_ticks(Tables(spark, root).quote_log))


def weekly_expiry(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return BT.weekly_expiry(BT.index_dates(t.option_bars), I.listed_index_expiries(t.master_dumps))


def monthly_expiry(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return BT.monthly_expiry(BT.index_dates(t.option_bars), I.listed_index_expiries(t.master_dumps))


def _cut(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder (for a small table used twice)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _backtest(spark: SparkSession, root: str, legs: DataFrame | None = None,
              index_ticks: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(leg entries, bars of each contract and day that they trade); both rest on stored tables."""
    t = Tables(spark, root)
    ticks = Q.index_ticks(t.quote_log) if index_ticks is None else index_ticks
    contracts = _cut(BT.leg_contracts(
        ticks, M.master_rows(t.master_dumps), I.listed_index_expiries(t.master_dumps), BT.legs_table(spark) if legs is None else legs,
    ))
    days = _cut(BT.contract_days(t.option_bars, contracts))
    return BT.leg_entries(contracts, days), days


def leg_entries(spark: SparkSession, root: str) -> DataFrame:
    entries, _ = _backtest(spark, root)
    return entries.select("date", "leg", "spot", "strike", "expiry", "name", "lot_size", "entry_price")


def leg_exits(spark: SparkSession, root: str) -> DataFrame:
    return BT.leg_exits(*_backtest(spark, root)).select(
        "date", "leg", "name", "entry_price", "stop", "exit_price", "exit_time", "stopped"
    )


def day_pnl(spark: SparkSession, root: str) -> DataFrame:
    return BT.day_pnl(BT.leg_exits(*_backtest(spark, root))).select("date", "day_pnl", "legs", "stopped_legs")


def intraday_mtm(spark: SparkSession, root: str) -> DataFrame:
    entries, days = _backtest(spark, root)
    return BT.intraday_mtm(BT.leg_exits(entries, days), entries, days).select("date", "max_mtm", "min_mtm")


def opening_gap(spark: SparkSession, root: str) -> DataFrame:
    return BT.opening_gap(Q.index_ticks(Tables(spark, root).quote_log))


def prev_day_breakout(spark: SparkSession, root: str) -> DataFrame:
    return BT.prev_day_breakout(Q.index_ticks(Tables(spark, root).quote_log))


def session_change(spark: SparkSession, root: str) -> DataFrame:
    return BT.session_change(Q.index_ticks(Tables(spark, root).quote_log))


def short_straddle_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Report rows of the backtest; index readings are decoded once and reused for entries and day context."""
    ticks = _cut(Q.index_ticks(Tables(spark, root).quote_log))
    entries, days = _backtest(spark, root, index_ticks=ticks)
    return BT.short_straddle_backtest(entries, BT.leg_exits(entries, days), ticks)


def parameter_set_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Every stored parameter set backtested as a short straddle in one job.

    Report rows per set, day and leg; a set that never entered has one row with the reason.
    """
    t = Tables(spark, root)
    sets = _cut(BT.parameter_sets(t.strategy_params, t.strategies))
    ticks = _cut(Q.index_ticks(t.quote_log))
    entries, days = _backtest(spark, root, BT.legs_from_sets(sets), ticks)
    rows = BT.short_straddle_backtest(entries, BT.leg_exits(entries, days), ticks)
    return rows.unionByName(BT.sets_without_entry(sets, entries), allowMissingColumns=True)


def _parameter_set_days(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The stored parameter sets, and the profits of each (params_id) on the days that it traded."""
    t = Tables(spark, root)
    sets = _cut(BT.parameter_sets(t.strategy_params, t.strategies))
    exits = BT.leg_exits(*_backtest(spark, root, BT.legs_from_sets(sets)))
    return sets, BT.report_days(exits).join(sets.select("strategy", "params_id"), "strategy")


def walk_forward_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Every strategy's best parameter set of each month, judged by the month after."""
    _, days = _parameter_set_days(spark, root)
    owners = Tables(spark, root).strategy_params.select(F.col("id").alias("params_id"), "strategy_id")
    return BT.walk_forward(_cut(days), owners)


def backtest_report_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Drawdown, streaks, stop histogram and monthly profits of every stored parameter set."""
    sets, days = _parameter_set_days(spark, root)
    days = days.withColumn("report_id", F.col("params_id"))
    most = sets.select(F.col("params_id").alias("report_id"), (2 * F.size("starts")).alias("legs"))
    return RM.report_metrics(_cut(days), most).withColumnRenamed("report_id", "params_id")


def backtest_summary(spark: SparkSession, root: str) -> DataFrame:
    """The report summary (total, mean, best, worst, wins, losses) of each backtested strategy."""
    days = _cut(BT.report_days(BT.leg_exits(*_backtest(spark, root))))
    names = days.select("report_id", "strategy").distinct()
    return names.join(RM.pnl_summary(days), "report_id")


# --- ticks ---------------------------------------------------------------------------------------

def ohlc_resample(spark: SparkSession, root: str) -> DataFrame:
    return TK.ohlc_resample(Q.priced_ticks(Tables(spark, root).quote_log))


def bar_tick_reconcile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return TK.bar_tick_reconcile(t.option_bars, Q.priced_ticks(t.quote_log), I.id_description(t.master_dumps))


# --- write-side jobs -----------------------------------------------------------------------------
# Output goes to ``store``, where a later run goes on from what it finds; without one, to a new folder
# under the session's checkpoint folder.

def master_ingest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return ML.master_ingest_job(spark, Tables(spark, root).master_dumps, store or job_folder(spark, "master_ingest"))


def master_snapshot(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return ML.master_snapshot_job(spark, Tables(spark, root).master_dumps, store or job_folder(spark, "master_snapshot"))


def quote_ingest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return QL.quote_ingest_job(spark, Tables(spark, root).quote_log, store or job_folder(spark, "quote_ingest"))


def tick_store_candles(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """One-minute candles with gaps, from the stored ticks; the log is decoded only where the store lacks it."""
    ticks = quote_ingest(spark, root, store or job_folder(spark, "tick_store"))
    return TK.minute_candles(ticks.where("price is not null and exchange_time is not null"))


def option_history_build(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    folder = store or job_folder(spark, "option_history")
    history, _ = H.option_history_build(spark, t.option_bars, folder, expiries=I.description_expiry(t.master_dumps))
    return history


def _set_aside(rows: DataFrame, folder: str, name: str) -> None:
    """Write rows that a job could not place to a side table, one part for each run."""
    rows.write.mode("errorifexists").parquet(os.path.join(folder, name, f"run_id={new_run_id()}"))


def option_chain_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The daily option chain from the stored history; bars of unlisted contracts go to ``unlisted_bars``."""
    folder = store or job_folder(spark, "option_chain")
    history = option_history_build(spark, root, os.path.join(folder, "history"))
    listed, unlisted = OC.with_contract(history, I.listed_contracts(Tables(spark, root).master_dumps, options_only=True))
    _set_aside(unlisted, folder, "unlisted_bars")
    return OC.option_chain_history(listed)


def option_volatility_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Implied volatility and delta of the stored history; bars of unlisted contracts go to ``unlisted_bars``."""
    t, folder = Tables(spark, root), store or job_folder(spark, "option_volatility")
    history = option_history_build(spark, root, os.path.join(folder, "history"))
    listed, unlisted = OC.with_contract(history, I.listed_contracts(t.master_dumps, options_only=True, with_strike=True))
    _set_aside(unlisted, folder, "unlisted_bars")
    return V.option_volatility(V.with_spot(listed, Q.quote_parse(t.quote_log)))


def instrument_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Trading terms of every instrument over time; a store is extended by the snapshots that it lacks."""
    master = _cut(M.master_ingest(Tables(spark, root).master_dumps))
    return IH.instrument_history_job(spark, master, store or job_folder(spark, "instrument_history"))


def open_interest_levels(spark: SparkSession, root: str) -> DataFrame:
    return OC.open_interest_levels(_cut(option_chain_history(spark, root)))


def client_statement(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Monthly statements of all clients; live fills of unknown orders go to ``unknown_orders``."""
    t = Tables(spark, root)
    known, unknown = ST.client_fills(t.positions, t.order_events)
    _set_aside(unknown, store or job_folder(spark, "client_statement"), "unknown_orders")
    fills = _cut(ST.monthly_fills(known))
    first, last = fills.agg(F.min("month"), F.max("month")).first()
    return ST.client_statement(fills, ST.monthly_fees(t.subscribers, t.strategies, first, last))


def bar_store_write(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return H.bar_store_write(spark, Tables(spark, root).option_bars, store or job_folder(spark, "bar_store"))


def dedup_rows(spark: SparkSession, root: str) -> DataFrame:
    source = table_path(root, "option_bars")
    return H.dedup_rows_job(spark, Tables(spark, root).option_bars, source, job_folder(spark, "dedup_rows"))


def report_ingest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return RL.report_ingest_job(spark, Tables(spark, root).report_lines, store or job_folder(spark, "report_ingest"))


def table_integrity_audit(spark: SparkSession, root: str, audit_date: str = "2024-03-29") -> DataFrame:
    return AU.table_integrity_audit_job(spark, Tables(spark, root), job_folder(spark, "integrity_audit"), audit_date)


def instrument_universe(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    as_of = U.resolve_as_of(t.master_dumps)
    universe = U.instrument_universe(spark, t.master_dumps, t.option_bars, as_of)
    path = U.write_universe(universe, job_folder(spark, "instrument_universe"), as_of)
    return spark.read.parquet(path)


# --- streams (run to completion on the files present, with checkpoints) --------------------------

def stream_ohlc(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Replay the quote log as a stream of live candles; finished ones are stored once."""
    return SQ.run_candles(SQ.stream_ticks(read_stream(spark, root, "quote_log")), store or job_folder(spark, "stream_ohlc"))


def stream_order_outcomes(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Replay the order log as a stream; each order's outcome is stored once, when its window closes."""
    return SO.run_order_outcomes(read_stream(spark, root, "order_events"), store or job_folder(spark, "stream_order_outcomes"))


def stream_subscribed_quotes(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    ticks = SQ.stream_ticks(read_stream(spark, root, "quote_log"), event_time="received_at")
    spans = SQ.subscribed_spans(Tables(spark, root).subscription_actions)
    data = run_to_parquet(SQ.subscribed_ticks(ticks, spans), store or job_folder(spark, "stream_subscribed_quotes"),
                          "stream_subscribed_quotes")
    return spark.read.schema(QL.TICKS_DDL).parquet(data)


def stream_stop_alerts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Replay the quote log as a stream and raise one alert for each open position whose stop is reached."""
    t = Tables(spark, root)
    watches = _cut(SA.stop_watches(t.positions, t.strategy_params, I.listed_contracts(t.master_dumps)))
    return SA.run_stop_alerts(read_stream(spark, root, "quote_log"), watches, store or job_folder(spark, "stream_stop_alerts"))
