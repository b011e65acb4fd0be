"""Backtest reports checked by equivalence and by recomputing their totals from the leg rows."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.oracle import rows_of
from tickspark import catalog
from tickspark.operators import backtest as BT
from tickspark.operators import instruments as I
from tickspark.operators.reports import report_metrics
from tickspark.sources import master as M
from tickspark.sources import quotes as Q
from tickspark.sources.tables import Tables


def run(spark, root, legs):
    t = Tables(spark, root)
    ticks = Q.index_ticks(t.quote_log)
    contracts = BT.leg_contracts(ticks, M.master_rows(t.master_dumps), I.listed_index_expiries(t.master_dumps), legs)
    days = BT.contract_days(t.option_bars, contracts)
    entries = BT.leg_entries(contracts, days)
    return BT.short_straddle_backtest(entries, BT.leg_exits(entries, days), ticks)


def test_parameter_set_equal_to_the_default_reproduces_it(spark, sf001):
    strategies = spark.createDataFrame([(1, "Short Straddle BANKNIFTY")], "id bigint, name string")
    params = spark.createDataFrame([(7, 1, "same", "13:00:00", "14:55:00", None, 30.0)],
                                   "id bigint, strategy_id bigint, name string, start_time string, end_time string, "
                                   "target double, stop_loss double")
    from_params = run(spark, sf001, BT.legs_from_sets(BT.parameter_sets(params, strategies))).drop("strategy")
    default = run(spark, sf001, BT.legs_table(spark)).drop("strategy")
    assert rows_of(from_params) == rows_of(default) and from_params.count() > 0


def test_report_rows_add_up(spark, sf001):
    rows = catalog.short_straddle_backtest(spark, sf001).collect()
    per_day = defaultdict(list)
    for r in rows:
        per_day[(r.strategy, r.date)].append(r)
    for legs in per_day.values():
        exited = [r for r in legs if r.exit_price is not None]
        assert all(r.day_pnl == sum(x.leg_pnl for x in exited) for r in exited)
        assert all(r.stopped_legs == sum(1 for x in exited if x.stopped) for r in exited)
        for r in exited:
            sign = 1 if r.stop >= r.entry_price else -1
            assert not r.stopped or r.exit_price == r.stop
            assert sign == 1  # sold legs: the stop lies above the entry


def test_summary_matches_the_day_profits(spark, sf001):
    days = catalog.day_pnl(spark, sf001).collect()
    profits = [int(d.day_pnl) for d in days]  # truncated toward zero, as the report prints them
    s = catalog.backtest_summary(spark, sf001).collect()[0]
    assert (s.days, s.total, s.best, s.worst) == (len(profits), sum(profits), max(profits), min(profits))
    assert s.wins == sum(1 for p in profits if p > 0) and s.losses == sum(1 for p in profits if p < 0)


def test_every_parameter_set_has_rows_or_a_reason(spark, sf001):
    df = catalog.parameter_set_backtest(spark, sf001).cache()
    params = Tables(spark, sf001).strategy_params.select("id").distinct().count()
    assert df.select("strategy").distinct().count() == params
    assert df.filter("reason is null and name is null").count() == 0
    assert df.filter(F.col("exit_price").isNotNull() & F.col("leg_pnl").isNull()).count() == 0


@pytest.mark.parametrize("stop", [10.0, 90.0])
def test_a_wider_stop_never_stops_more_legs(spark, sf001, stop):
    def stopped(pct):
        legs = spark.createDataFrame([(n, leg, u, s, o, side, lots, e, x, pct, None)
                                      for n, leg, u, s, o, side, lots, e, x, _, _ in BT.DEFAULT_LEGS], BT.LEGS_SCHEMA)
        return {(r.date, r.leg) for r in run(spark, sf001, legs).filter("stopped").collect()}
    assert stopped(stop + 50.0) <= stopped(stop)


BARS = "name string, datetime timestamp_ntz, high decimal(12,2), low decimal(12,2), close decimal(12,2)"


def made_up_day(spark, stop, target):
    """One sold leg of lot size 10, entered at 100.00 at 13:00, with bars made up for the test."""
    bars = [("X", 0, 105, 95, 100), ("X", 1, 110, 99, 108), ("X", 1, 110, 99, 107), ("X", 2, 112, 69, 80), ("X", 3, 131, 90, 120), ("X", 5, 100, 90, 95), ("Y", 0, 1, 1, 1)]
    bars = spark.createDataFrame(bars, "name string, m int, high int, low int, close int").selectExpr(
        "name", "timestamp_ntz'2024-01-03 13:00:00' + make_dt_interval(0, 0, m) as datetime", "high", "low", "close")
    bars = bars.select(*[F.col(x.split()[0]).cast(x.split()[1]) for x in BARS.split(", ")])
    contracts = spark.sql(f"""select 's' strategy, date'2024-01-03' date, 1 leg, 'SELL' side, 1 lots, '13:00:00' entry_time,
        '13:04:00' exit_time, cast({stop} as double) stop_pct, cast({target} as double) target_pct, 'X' name, 10 lot_size""")
    days = BT.contract_days(bars, contracts)
    assert [r.name for r in days.collect()] == ["X"]
    entries = BT.leg_entries(contracts, days)
    return entries, BT.leg_exits(entries, days), days


@pytest.mark.parametrize("stop, target, price, minute, best, worst", [
    (30, "null", 130, 3, 200, -300),    # stopped at 130 in the bar that reaches 131
    ("null", 30, 70, 2, 300, -80),      # target 70 reached by the low of 69, frozen there
    ("null", "null", 120, 3, 200, -200),  # held to the last bar before the exit time
    (12, 30, 112, 2, 0, -120),          # one bar reaches both: the stop wins
])
def test_exit_and_marks_worked_out_by_hand(spark, stop, target, price, minute, best, worst):
    entries, exits, days = made_up_day(spark, stop, target)
    leg = exits.collect()[0]
    assert (leg.exit_price, leg.exit_time.minute) == (price, minute)
    marks = BT.intraday_mtm(exits, entries, days).collect()[0]
    assert (marks.max_mtm, marks.min_mtm) == (best, worst)


def test_marks_between_steps_use_the_latest_bar(spark):
    entries, exits, days = made_up_day(spark, "null", "null")
    marks = BT.intraday_mtm(exits, entries, days, step_minutes=4).collect()[0]
    assert (marks.max_mtm, marks.min_mtm) == (0, -200)


def test_report_metrics_of_made_up_days(spark):
    days = spark.sql("""select * from values (1L, date'2023-12-29', 50L, 2, 0), (1L, date'2024-01-01', -80L, 2, 2),
        (1L, date'2024-01-02', -10L, 2, 1) t(report_id, date, profit, legs, stopped_legs)""")
    reports = spark.sql("select * from values (1L, 2), (2L, 0) t(report_id, legs)")
    found = {(r.report_id, r.metric): r.value for r in report_metrics(days, reports).collect()}
    assert found[1, "Max Drawdown (MDD)"] == -90 and found[1, "Max Winning Streak"] == 1 and found[1, "Max Losing Streak"] == 2
    assert [found[1, f"{k} SL/TP Hit Count"] for k in range(3)] == [1, 1, 1]
    assert (found[1, "2023 Dec"], found[1, "2024 Jan"], found[1, "2024 Total"], found[1, "2024 Feb"]) == (50, -90, -90, 0)
    assert {k: v for k, v in found.items() if k[0] == 2} == {
        (2, "Max Drawdown (MDD)"): 0, (2, "Max Winning Streak"): 0, (2, "Max Losing Streak"): 0, (2, "0 SL/TP Hit Count"): 0}
