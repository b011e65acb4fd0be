"""Master parsing, contract-name rules, ATM rounding, expiry calendar and lookups."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tickspark.functions.contracts import bar_option_type, bar_strike, bar_underlying, symbol_underlying
from tickspark.operators import backtest as BT
from tickspark.operators import instruments as I
from tickspark.sources import master as M

FO = "NSEFO|{id}|2|NIFTY|NIFTY24118{strike}CE|OPTIDX|NIFTY-OPTIDX|24{id}|2604.00|0.05|1801|0.05|50|990001|NIFTY 50|2024-01-18T14:30:00|{strike}|3"


def dumps_frame(spark, rows):
    return spark.createDataFrame(rows, "snapshot_date date, segment string, line string, downloaded_at timestamp_ntz")


@pytest.fixture(scope="module")
def dumps(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 8)
    at = dt.datetime(2024, 1, 1, 8, 0)
    rows = [
        (d1, "NSEFO", FO.format(id=35000, strike=21700) + "\r", at),
        (d1, "NSEFO", FO.format(id=35000, strike=21700), at),               # downloaded twice
        (d1, "NSEFO", "   ", at),                                            # blank
        (d1, "NSEFO", "NSEFO|30000|1|NIFTY|NIFTY24JANFUT|FUTIDX|NIFTY-FUTIDX|2400030000|23870.00|19530.00|1801|0.05|50|990001|NIFTY 50|2024-01-25T14:30:00", at),
        (d1, "NSEFO", FO.format(id=35001, strike=21750) + "|extra", at),    # a 19th field
        (d1, "NSEFO", "NSEFO|35002|2|NIFTY|NIFTY2411821800CE|OPTIDX", at),   # cut short
        (d1, "NSEFO", "NSEFO|abc|2|NIFTY|BROKEN|OPTIDX", at),                # unreadable id
        (d1, "NSECM", "NSECM|1000001000|8|VERKAPHARM|VERKAPHARM-EQ|EQ|VERKAPHARM-EQ|1101|120.64|80.42|606920|0.05|1", at),
        (d1, "NSECM", "NSECM|1000002000|8|SOMETEX|SOMETEX-SM|SM|SOMETEX-SM|1102|50.00|40.00|100|0.05|1", at),
        (d2, "NSEFO", FO.format(id=35000, strike=21700), at),
        (d2, "NSECM", "NSECM|1000001000|8|VERKAPHARM|VERKAPHARM-EQ|EQ|VERKAPHARM-EQ|1101|121.00|80.42|606920|0.05|1", at),
    ]
    return dumps_frame(spark, rows)


def test_fo_parse_types_and_flags(dumps):
    rows = M.master_fo_parse(dumps).collect()
    assert len(rows) == 7  # the blank line is skipped, repeats kept
    full = [r for r in rows if r.exchange_instrument_id == 35000 and r.snapshot_date == dt.date(2024, 1, 1)]
    assert len(full) == 2 and all(r.option_type == 3 and r.field_count == 18 for r in full)
    assert full[0].contract_expiration == dt.datetime(2024, 1, 18, 14, 30)
    assert full[0].strike_price == Decimal("21700.00")
    fut = [r for r in rows if r.exchange_instrument_id == 30000][0]
    assert (fut.field_count, fut.strike_price, fut.option_type) == (16, None, None)
    long_line = [r for r in rows if r.exchange_instrument_id == 35001][0]
    assert long_line.field_count == 19 and long_line.option_type == 3
    short = [r for r in rows if r.exchange_instrument_id == 35002][0]
    assert short.field_count == 6 and short.lot_size is None
    assert any(r.exchange_instrument_id is None and r.description == "BROKEN" for r in rows)


def test_eq_parse_keeps_eq_and_be(dumps):
    rows = M.master_eq_parse(dumps).collect()
    assert {r.name for r in rows} == {"VERKAPHARM"}
    assert all(r.field_count == 13 and r.underlying_index_name is None for r in rows)


def test_ingest_dedups_and_quarantines(dumps):
    master, quarantine = M.master_ingest_frames(dumps)
    keys = [(r.snapshot_date, r.exchange_segment, r.exchange_instrument_id) for r in master.collect()]
    assert len(keys) == len(set(keys))
    assert (dt.date(2024, 1, 1), "NSEFO", 35001) not in keys
    reasons = sorted(r.reason for r in quarantine.collect())
    assert reasons == ["no_instrument_id", "too_many_fields"]


def test_snapshot_defaults_to_latest(dumps):
    rows = I.instrument_search(dumps, "nifty2411821700").collect()
    assert [(r.exchange_instrument_id) for r in rows] == [35000]
    assert I.instrument_search(dumps, "VERKAPHARM").count() == 1


def test_lookups(spark, dumps):
    symbols = spark.createDataFrame([("NIFTY2411821700CE",), ("NOPE",)], "symbol string")
    got = {r.symbol: r.exchange_instrument_id for r in I.fo_lookup(symbols, dumps).collect()}
    assert got == {"NIFTY2411821700CE": 35000, "NOPE": -1}
    eq = {r.symbol: r.exchange_instrument_id
          for r in I.eq_lookup(spark.createDataFrame([("VERKAPHARM",), ("NIFTY",)], "symbol string"), dumps).collect()}
    assert eq == {"VERKAPHARM": 1000001000, "NIFTY": -1}


def test_lowest_id_wins(spark):
    at = dt.datetime(2024, 1, 1)
    d = dumps_frame(spark, [(dt.date(2024, 1, 1), "NSEFO", FO.format(id=i, strike=21700), at) for i in (36001, 36000)])
    got = I.fo_lookup(spark.createDataFrame([("NIFTY2411821700CE",)], "symbol string"), d).collect()
    assert got[0].exchange_instrument_id == 36000


def test_symbol_rules(spark):
    names = ["NIFTY2411821700CE", "BANKNIFTY24JAN47000PE", "FINNIFTY24JAN20350PE", "KAKATEX24FEB1250PE",
             "NIFTY24JANFUT", "M&M24FEB1500CE", "NIFTY24JAN100000CE"]
    df = spark.createDataFrame([(n,) for n in names], "name string").select(
        "name", bar_underlying("name").alias("u"), bar_option_type("name").alias("t"), bar_strike("name").alias("s"),
        symbol_underlying("name").alias("su"))
    got = {r.name: (r.u, r.t, r.s, r.su) for r in df.collect()}
    assert got["NIFTY2411821700CE"] == ("NIFTY", "CE", 21700, "NIFTY")
    assert got["BANKNIFTY24JAN47000PE"] == ("BANKNIFTY", "PE", 47000, "BANKNIFTY")
    assert got["FINNIFTY24JAN20350PE"][0] is None and got["FINNIFTY24JAN20350PE"][3] == "FINNIFTY"
    assert got["KAKATEX24FEB1250PE"] == (None, "PE", 1250, "KAKATEX")
    assert got["NIFTY24JANFUT"][1:3] == (None, 4)  # "4JANF" with letters removed
    assert got["M&M24FEB1500CE"][3] == "M&M"
    # the positional rule misreads a six-digit strike, and is kept as is
    assert got["NIFTY24JAN100000CE"][2] == 0  # "00000" of "00000CE"


def test_atm_halves_to_even(spark):
    ticks = spark.createDataFrame(
        [(1, 0, 990001, Decimal("15725")), (2, 0, 990001, Decimal("15775")), (3, 0, 990002, Decimal("32262.55")),
         (4, 0, 990003, Decimal("21000"))],
        "msg_id bigint, pos int, exchange_instrument_id bigint, price decimal(12,2)")
    got = {r.msg_id: r.atm for r in BT.atm_strike(ticks).collect()}
    assert got == {1: 15700, 2: 15800, 3: 32300, 4: None}


def brute_weekly(d, listed):
    thu = d + dt.timedelta(days=(3 - d.weekday()) % 7)
    if thu in listed:
        return thu
    return d + dt.timedelta(days=(2 - d.weekday()) % 7)


def brute_monthly(d, listed):
    thu = d + dt.timedelta(days=(3 - d.weekday()) % 7)
    nxt = dt.date(thu.year + (thu.month == 12), thu.month % 12 + 1, 1)
    last = nxt - dt.timedelta(days=1)
    last -= dt.timedelta(days=(last.weekday() - 3) % 7)
    return last if last in listed else last - dt.timedelta(days=1)


def test_expiries_match_brute_force_calendar(spark):
    start = dt.date(2021, 1, 1)
    dates = [start + dt.timedelta(days=i) for i in range(400)]
    thursdays = [d for d in dates if d.weekday() == 3]
    listed = set(thursdays[::3]) | {dt.date(2021, 5, 20)}
    listed_df = spark.createDataFrame([("BANKNIFTY", d) for d in sorted(listed)], "underlying string, expiry date")
    frame = spark.createDataFrame([("BANKNIFTY", d) for d in dates], "underlying string, date date")
    weekly = {r.date: (r.expiry, r.is_listed) for r in BT.weekly_expiry(frame, listed_df).collect()}
    monthly = {r.date: (r.expiry, r.is_listed) for r in BT.monthly_expiry(frame, listed_df).collect()}
    for d in dates:
        w = brute_weekly(d, listed)
        assert weekly[d] == (w, w in listed), d
        m = brute_monthly(d, listed)
        assert monthly[d] == (m, m in listed), d
    assert weekly[dt.date(2021, 5, 20)][0] == dt.date(2021, 5, 20)


def test_monthly_roll_example(spark):
    listed = spark.createDataFrame([("NIFTY", dt.date(2021, 6, 24))], "underlying string, expiry date")
    frame = spark.createDataFrame([("NIFTY", dt.date(2021, 5, 28))], "underlying string, date date")
    assert BT.monthly_expiry(frame, listed).collect()[0].expiry == dt.date(2021, 6, 24)


def test_horizon_is_inclusive(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 15), dt.datetime(2024, 3, 1, 0, 0)), (dt.date(2024, 1, 15), dt.datetime(2024, 3, 1, 0, 1)),
         (dt.date(2024, 1, 15), dt.datetime(2024, 1, 15, 0, 0)), (dt.date(2024, 1, 15), dt.datetime(2024, 1, 14, 23, 59))],
        "as_of date, contract_expiration timestamp_ntz")
    kept = sorted(r.contract_expiration for r in I.horizon_filter(df).collect())
    assert kept == [dt.datetime(2024, 1, 15), dt.datetime(2024, 3, 1)]


def test_universe_plan_has_no_cartesian_product(spark, sf001):
    from tickspark.plans.universe import instrument_universe
    from tickspark.sources.tables import Tables

    t = Tables(spark, sf001)
    plan = instrument_universe(spark, t.master_dumps, t.option_bars)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_legs_from_parameter_sets(spark):
    from tickspark.operators.backtest import legs_from_sets, parameter_sets

    strategies = spark.createDataFrame([(1, "Short Straddle 13:00 BANKNIFTY"), (2, "Scalper NIFTY 10:15"), (3, "No index")],
                                       "id bigint, name string")
    params = spark.createDataFrame(
        [(10, 1, "set-a", "{13:00:00,09:20:00,13:00:00}", None, None, 30.0), (11, 2, "set-b", "10:15:00", "14:55:00", 50.0, 25.0),
         (12, 3, "set-c", "10:00:00", None, None, 10.0), (13, 9, "set-d", "10:00:00", None, None, 10.0)],
        "id bigint, strategy_id bigint, name string, start_time string, end_time string, target double, stop_loss double")
    legs = legs_from_sets(parameter_sets(params, strategies)).collect()
    got = {(r.strategy, r.leg): r for r in legs}
    assert sorted(got) == [("10@set-a", 1), ("10@set-a", 2), ("10@set-a", 3), ("10@set-a", 4), ("11@set-b", 1), ("11@set-b", 2)]
    assert [(got["10@set-a", k].entry_time, got["10@set-a", k].option_type) for k in (1, 2, 3, 4)] == [
        ("09:20:00", 4), ("09:20:00", 3), ("13:00:00", 4), ("13:00:00", 3)]
    a = got["10@set-a", 1]
    assert (a.underlying, a.spot_id, a.exit_time, a.stop_pct, a.target_pct) == ("BANKNIFTY", 990002, "15:05:00", 30.0, None)
    b = got["11@set-b", 2]
    assert (b.underlying, b.option_type, b.exit_time, b.target_pct) == ("NIFTY", 3, "14:55:00", 50.0)
