"""Small built tables for jobs over the instrument master, ticks and the integrity audit."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D
from types import SimpleNamespace

import pytest

from tests.test_market_jobs import at, bar, table
from tickspark.operators import backtest, instruments, positions, ticks
from tickspark.plans import audit, universe

TICKS = "msg_id bigint, pos int, message_code int, exchange_segment int, exchange_instrument_id bigint, price decimal(12,2), exchange_time timestamp_ntz"


def fo_line(k, kind, name, description, series, expiry, strike="", option=""):
    return f"NSEFO|{k}|{kind}|{name}|{description}|{series}|{name}-{series}|{k}|1|1|1800|0.05|50|1|Nifty 50|{expiry}T14:30:00|{strike}|{option}"


LINES = [
    ("NSEFO", fo_line(1, 2, "NIFTY", "NIFTY24FEB21700CE", "OPTIDX", "2024-02-29", 21700, 3)),
    ("NSEFO", fo_line(2, 2, "NIFTY", "NIFTY24FEB21725CE", "OPTIDX", "2024-02-29", 21725, 3)),  # between the ladder's steps
    ("NSEFO", fo_line(3, 2, "NIFTY", "NIFTY24JUN21700CE", "OPTIDX", "2024-06-27", 21700, 3)),  # expires too late
    ("NSEFO", fo_line(4, 1, "NIFTY", "NIFTY24FEBFUT", "FUTIDX", "2024-02-29") + "\r"),
    ("NSEFO", fo_line(5, 1, "FINNIFTY", "FINNIFTY24FEBFUT", "FUTIDX", "2024-02-27")),
    ("NSEFO", fo_line(6, 2, "ABC", "ABC24FEB100PE", "OPTSTK", "2024-02-29", 100, 4)),
    ("NSEFO", fo_line(7, 2, "NIFTY", "NIFTY24FEB21700CE-OLD", "OPTIDX", "2024-02-29", 21700, 3)),
    ("NSECM", "NSECM|11|8|KOTEX|KOTEX-EQ|EQ|KOTEX-EQ|11|1|1|100|0.05|1"),
    ("NSECM", "NSECM|12|8|KOTEXT|KOTEXT-EQ|EQ|KOTEXT-EQ|12|1|1|100|0.05|1"),
    ("NSECM", "NSECM|13|8|SMBANK|SMBANK-SM|SM|SMBANK-SM|13|1|1|100|0.05|1"),
]


@pytest.fixture(scope="module")
def dumps(spark):
    return table(spark, "master_dumps", [{"snapshot_date": dt.date(2024, 2, 5), "segment": s, "line": x} for s, x in LINES])


def test_universe_and_live_contracts(spark, dumps):
    bars = table(spark, "option_bars", [bar("NIFTY24FEB21700CE", "10 10:00:00")])
    found = {r.exchange_instrument_id for r in universe.instrument_universe(spark, dumps, bars).collect()}
    assert found == {1, 4, 7, 11}
    assert {r.exchange_instrument_id for r in instruments.live_derivatives(dumps).collect()} == {1, 2, 4, 7}
    names = spark.createDataFrame([("KOTEXT",)], "watch_name string")
    assert [r.name for r in instruments.equity_watchlist(dumps, names).collect()] == ["KOTEXT"]


def test_contracts_resolve_to_the_lowest_id(spark, dumps):
    fill = {"exchange": "NSEFO ", "instrument_type": "OPTIDX  ", "underlying": "NIFTY", "expiry": "29-02-2024", "option_type": "CE", "strike": 21700}
    ledger = table(spark, "positions", [fill, fill | {"strike": 21750}, fill | {"instrument_type": "FUTIDX", "option_type": None, "strike": None}])
    rows = instruments.contract_resolve(instruments.contract_requests(ledger), dumps).collect()
    assert {(r.series, r.strike): r.exchange_instrument_id for r in rows} == {("OPTIDX", 21700): 1, ("OPTIDX", 21750): None, ("FUTIDX", None): 4}


def some_ticks(spark, rows, code=1501, segment=2):
    return spark.createDataFrame([(k, 0, code, segment, i, D(p), at(t)) for k, (i, p, t) in enumerate(rows)], TICKS)


def test_positions_are_marked_at_the_last_price(spark):
    net = spark.createDataFrame([(1, 1, n, "MIS", q, D(100)) for n, q in (("A", -5), ("B", 2), ("C", 1))],
                                "strategy_id bigint, broker_id bigint, instrument string, product_type string, net_qty bigint, cash decimal(22,1)")
    ids = spark.createDataFrame([("A", 7), ("B", 8), ("C", -1)], "symbol string, exchange_instrument_id bigint")
    prices = some_ticks(spark, [(7, "9", "02 10:00:00"), (7, "11", "02 15:30:00"), (7, "99", "02 15:30:01")])
    rows = positions.position_mtm(net, ids, prices, "2024-01-02 15:30:00").collect()
    assert {r.instrument: (r.ltp, r.mtm) for r in rows} == {"A": (11, 45), "B": (None, None), "C": (None, None)}


def test_bar_close_against_the_last_tick_of_its_minute(spark):
    bars = table(spark, "option_bars", [bar("A", "02 10:00:30", close=D(5)), bar("A", "02 10:00:30", close=D(7)), bar("A", "02 10:05:00"), bar("B", "02 10:00:00")])
    names = spark.createDataFrame([(2, 7, "A")], "_seg int, _id bigint, instrument_name string")
    prices = some_ticks(spark, [(7, "1", "02 10:00:29"), (7, "6", "02 10:00:30"), (7, "4", "02 10:01:29"), (7, "2", "02 10:01:30")])
    assert [(r.name, r.datetime, r.bar_close, r.tick_close, r.diff) for r in ticks.bar_tick_reconcile(bars, prices, names).collect()] == [("A", at("02 10:00:30"), 7, 4, 3)]


def test_candles_start_at_the_session(spark):
    prices = some_ticks(spark, [(7, "3", "02 09:14:59"), (7, "5", "02 09:15:00"), (7, "9", "02 09:19:59"), (7, "4", "02 09:19:59"), (7, "8", "02 09:20:00")])
    rows = ticks.ohlc_resample(prices, start="2024-01-02 09:15:00").collect()
    assert {r.window_start: (r.open, r.high, r.low, r.close, r.ticks) for r in rows} == {
        at("02 09:15:00"): (5, 9, 4, 4, 3), at("02 09:20:00"): (8, 8, 8, 8, 1)}


def test_gap_and_change_of_an_index(spark):
    levels = some_ticks(spark, [(990001, "200", "02 09:15:00"), (990001, "210", "02 13:00:00"), (990001, "190", "02 14:54:59"), (990001, "199", "02 15:30:00"),
                                (990001, "1", "05 09:14:59"), (990001, "202", "05 09:20:00")], 1504, 1)
    gaps = {r.date.day: (r.open, r.prev_close, r.gap, r.gap_pct) for r in backtest.opening_gap(levels).collect()}
    assert gaps[5] == (202, 199, 3, D("1.51")) and gaps.get(2, (200, None, None, None))[1:] == (None, None, None)
    change = {r.date.day: (r.spot_entry, r.spot_exit, r.change) for r in backtest.session_change(levels).collect()}
    assert change == {2: (210, 190, -20), 5: (202, 202, 0)}


def test_audit_counts_and_keeps_offending_rows(spark):
    strategies = table(spark, "strategies", [{"id": 1}, {"id": 1, "name": "b"}, {"id": 1}, {"id": None}, {"id": None}])
    tables = SimpleNamespace(strategies=strategies, **{
        n: table(spark, n, rows) for n, rows in {
            "option_bars": [bar("A", "02 10:00:00")], "positions": [{"id": 1, "strategy_id": 1}, {"id": 2, "strategy_id": 9, "order_id": 5}],
            "subscribers": [], "strategy_params": [], "order_events": []}.items()})
    store = tempfile.mkdtemp()
    for _ in range(2):  # a second audit of the day replaces the first
        rows = audit.table_integrity_audit_job(spark, tables, store, "2024-01-02").collect()
    found = {(r.table_name, r.check): r.value for r in rows}
    assert len(rows) == len(found) == 6 * 3 + 3
    assert {k: v for k, v in found.items() if v} == {
        ("strategies", "rows"): 5, ("strategies", "repeated_rows"): 2, ("strategies", "key_repeats"): 3,
        ("option_bars", "rows"): 1, ("positions", "rows"): 2, ("positions", "orphans"): 2}
    kept = spark.read.parquet(f"{store}/offending_rows").groupBy("check").count().collect()
    assert {r["check"]: r["count"] for r in kept} == {"repeated_rows": 2, "key_repeats": 2, "orphans": 2}
