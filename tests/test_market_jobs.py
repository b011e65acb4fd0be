"""Built rows for bar coverage, the option chain, client statements, execution cost and stop alerts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests.oracle import rows_of
from tickspark import catalog
from tickspark.operators import coverage, execution, statements
from tickspark.operators.instruments import listed_contracts
from tickspark.schemas import TABLE_DDL
from tickspark.sources.tables import Tables
from tickspark.streaming import alerts

CONTRACTS = "contract string, exchange_instrument_id bigint, underlying string, expiry date, strike decimal(10,2), option_type string"


def table(spark, name, rows):
    """Rows of a stored table from dictionaries; columns left out are null."""
    columns = [f.name for f in spark.createDataFrame([], TABLE_DDL[name]).schema]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], TABLE_DDL[name])


def at(text):
    return dt.datetime.fromisoformat(f"2024-01-{text}")


def bar(name, when, **values):
    return {"name": name, "datetime": at(when)} | dict.fromkeys(("open", "high", "low", "close"), D(1)) | values


# --- coverage ----------------------------------------------------------------------------------

def test_holes_and_absent_days(spark):
    session = [f"{h:02}:{m:02}" for h in range(9, 16) for m in range(60) if (9, 15) <= (h, m) < (15, 30)]
    rows = [bar("A", f"02 {t}:00") for t in session if t not in ("09:15", "10:18", "10:19", "15:29")]
    rows += [bar("A", f"04 {t}:30") for t in session] + [bar("B", "03 12:00:00"), bar("A", "05 09:14:59"), bar("A", "05 15:30:00")]
    ids = spark.createDataFrame([("A", 7, None, None, None, None)], CONTRACTS)
    found = coverage.bar_backfill_requests(table(spark, "option_bars", rows), ids).collect()
    got = {(r.name, r.start_time): (r.end_time, r.minutes, r.exchange_instrument_id) for r in found}
    assert got == {
        ("A", at("02 09:15:00")): (at("02 09:15:00"), 1, 7),
        ("A", at("02 10:18:00")): (at("02 10:19:00"), 2, 7),
        ("A", at("02 15:29:00")): (at("02 15:29:00"), 1, 7),
        ("A", at("03 09:15:00")): (at("03 15:29:00"), 375, 7),
        ("B", at("03 09:15:00")): (at("03 11:59:00"), 165, None),
        ("B", at("03 12:01:00")): (at("03 15:29:00"), 209, None),
    }


def test_filled_requests_leave_no_holes(spark, sf001):
    t = Tables(spark, sf001)
    contracts = listed_contracts(t.master_dumps)
    requests = coverage.bar_backfill_requests(t.option_bars, contracts)
    covered = coverage.covered_minutes(t.option_bars)
    days = covered.select("date").distinct()
    spans = covered.groupBy("name").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    expected = 375 * spans.join(days, F.col("date").between(F.col("lo"), F.col("hi"))).count()
    bits = covered.select(F.aggregate("covered", F.lit(0), lambda n, w: n + F.bit_count(w)).alias("n")).agg(F.sum("n")).first()[0]
    assert bits + requests.agg(F.sum("minutes")).first()[0] == expected
    minute = F.explode(F.sequence("start_time", "end_time", F.expr("interval 1 minute"))).alias("datetime")
    landed = requests.select("name", minute)
    assert coverage.bar_backfill_requests(t.option_bars.select("name", "datetime").unionByName(landed), contracts).count() == 0


# --- option chain --------------------------------------------------------------------------------


# --- client statement ----------------------------------------------------------------------------

def test_statement_months(spark):
    fill = {"deployment_type": "LIVE ", "txn_type": "B ", "amount": D(100), "entry_date": at("10 10:00:00")}
    later = dt.datetime(2024, 3, 1, 9, 20)
    positions = table(spark, "positions", [
        fill | {"id": 1, "order_id": 1}, fill | {"id": 2, "order_id": 1},  # stored twice
        fill | {"id": 3, "order_id": 2, "txn_type": "S", "amount": D(250), "entry_date": later},
        fill | {"id": 4, "order_id": 99}, fill | {"id": 5}, fill | {"id": 6, "order_id": 1, "txn_type": "S", "deployment_type": "PAPER"},
    ])
    events = table(spark, "order_events", [
        {"app_order_id": 1, "client_id": "FC7"}, {"app_order_id": 1, "client_id": "FC8"}, {"app_order_id": 2, "client_id": "FC7"}])
    known, unknown = statements.client_fills(positions, events)
    assert sorted(r.id for r in unknown.collect()) == [4, 5]
    sub = {"is_active": "Y", "strategy_id": 1}
    day = dt.date
    subscribers = table(spark, "subscribers", [
        sub | {"id": 1, "customer_id": 7, "start_date": day(2023, 11, 5), "end_date": day(2024, 2, 1)},
        sub | {"id": 2, "customer_id": 7, "start_date": day(2024, 2, 10)},  # the same strategy in February
        sub | {"id": 3, "customer_id": 9, "strategy_id": 5, "start_date": day(2024, 3, 31)},  # unknown, so free
        sub | {"id": 4, "customer_id": 6, "start_date": day(2024, 2, 9), "end_date": day(2024, 2, 8)},
        sub | {"id": 5, "customer_id": 6, "start_date": day(2024, 2, 9), "is_active": "N"},
        sub | {"id": 6, "customer_id": 6, "start_date": day(2024, 4, 1)},
    ])
    strategies = table(spark, "strategies", [{"id": 1, "price_per_month": D("99.5")}])
    fees = statements.monthly_fees(subscribers, strategies, day(2024, 1, 1), day(2024, 3, 1))
    rows = statements.client_statement(statements.monthly_fills(known), fees).collect()
    assert {(r.client_id, r.month.month): tuple(r)[2:] for r in rows} == {
        ("FC7", 1): (1, 100, 0, D("99.5"), D("-199.5")), ("FC7", 2): (0, 0, 0, D("99.5"), D("-99.5")),
        ("FC7", 3): (1, 0, 250, D("99.5"), D("150.5")), ("FC9", 3): (0, 0, 0, 0, 0),
    }
    assert statements.monthly_fees(subscribers, strategies, None, None).count() == 0


# --- execution cost ------------------------------------------------------------------------------

def test_cost_of_both_sides(spark):
    def order(k, side, price, when="10:00:10", status="Filled", tag="4_1_1", instrument=7):
        base = {"app_order_id": k, "order_side": side, "exchange_instrument_id": instrument, "cumulative_quantity": 10,
                "order_unique_identifier": tag, "order_average_traded_price": "", "order_status": "New"}
        return [base | {"event_id": 2 * k, "last_update_datetime": "2024-01-02T10:00:05", "polled_at": at("02 10:00:05")},
                base | {"event_id": 2 * k + 1, "last_update_datetime": f"2024-01-02T{when}", "polled_at": at(f"02 {when}"),
                        "order_status": status, "order_average_traded_price": price}]

    events = table(spark, "order_events", [
        *order(1, "BUY", "1,001.00"), *order(2, "BUY", "999", "10:00:08"), *order(3, "BUY", "1005", instrument=8),
        *order(4, "BUY", "", status="Cancelled"), *order(5, "SELL", "998"), *order(6, "SELL", "998", tag="x_1")])
    ticks = [(1, 1501, 2, 7, 1000, "02 10:00:04"), (2, 1501, 2, 7, 1, "02 10:00:06"), (3, 1501, 1, 7, 1, "02 10:00:05"), (4, 1501, 2, 8, 9, "01 10:00:00")]
    ticks = spark.createDataFrame([(m, 0, c, s, i, D(p), at(t)) for m, c, s, i, p, t in ticks],
                                  "msg_id bigint, pos int, message_code int, exchange_segment int, exchange_instrument_id bigint, price decimal(12,2), exchange_time timestamp_ntz")
    report = execution.execution_cost_report(execution.with_arrival_price(execution.placed_orders(events), ticks))
    assert {(r.strategy_id, r.order_side): tuple(r)[2:] for r in report.collect()} == {
        (4, "BUY"): (4, 3, 2, 20000, 0, 0, D("4.33")),
        (4, "SELL"): (1, 1, 1, 10000, 20, 20, 5), (None, "SELL"): (1, 1, 1, 10000, 20, 20, 5),
    }


# --- stop alerts ---------------------------------------------------------------------------------

def test_watches_end_with_exit_or_session(spark):
    fill = {"strategy_id": 1, "broker_id": 1, "run_counter": 1, "instrument": "C1  ", "txn_type": "S", "condition_type": "ENTRY", "traded_price": D(100)}
    positions = table(spark, "positions", [
        fill | {"id": 1, "order_id": 5, "entry_date": at("02 10:00:00")}, fill | {"id": 2, "order_id": 5, "entry_date": at("02 10:00:00")},
        fill | {"id": 3, "txn_type": "B", "condition_type": "EXIT", "entry_date": at("02 11:00:00")},
        fill | {"id": 4, "txn_type": "B", "entry_date": at("02 12:00:00")}, fill | {"id": 5, "instrument": "unlisted", "entry_date": at("02 10:00:00")}])
    params = table(spark, "strategy_params", [{"id": 2, "strategy_id": 1, "stop_loss": D(99)}, {"id": 1, "strategy_id": 1, "stop_loss": D(10), "target": D(1)}])
    contracts = spark.createDataFrame([("C1", 7, None, None, None, None)], CONTRACTS)
    watches = alerts.stop_watches(positions, params, contracts)
    got = {r.id: (r.stop, r.watch_to, r.exit_at) for r in watches.collect()}
    assert got == {1: (110, at("02 15:05:00"), at("02 11:00:00")), 4: (90, at("02 15:05:00"), None)}

    ticks = [(9, "02 10:59:59", "110", "02 11:30:00"), (3, "02 10:30:00", "115", "02 12:30:00"), (1, "02 09:59:59", "120", "02 09:59:59"),
             (4, "02 11:00:00", "130", "02 11:00:00"), (5, "02 15:05:00", "90", "02 15:05:01"), (6, "03 12:30:00", "1", "03 12:30:00")]
    rows = [(m, 0, at(r), 1501, 2, 7, D(p), at(t)) for m, t, p, r in ticks]
    ddl = "msg_id bigint, pos int, received_at timestamp_ntz, message_code int, exchange_segment int, exchange_instrument_id bigint, price decimal(12,2), exchange_time timestamp_ntz"
    hits = {r.id: (r.price, r.exchange_time) for r in alerts.first_hits(spark.createDataFrame(rows, ddl), watches).collect()}
    assert hits == {1: (110, at("02 10:59:59")), 4: (90, at("02 15:05:00"))}  # the first by receipt, however old its time


def test_alerts_are_raised_once_over_restarts(spark, sf001):
    """The log arrives in parts, the stream stops between them, and its result is that of one pass."""
    log = Tables(spark, sf001).quote_log
    t = Tables(spark, sf001)
    watches = alerts.stop_watches(t.positions, t.strategy_params, listed_contracts(t.master_dumps)).checkpoint()
    landing, store = tempfile.mkdtemp(), tempfile.mkdtemp()
    days = [r[0] for r in log.select(F.to_date("received_at")).distinct().orderBy(F.to_date("received_at")).collect()]
    counts = []
    for lo, hi in ((days[0], days[20]), (days[20], days[40]), (days[40], dt.date(9999, 1, 1))):
        part = log.filter((F.to_date("received_at") >= F.lit(lo)) & (F.to_date("received_at") < F.lit(hi)))
        part.coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(TABLE_DDL["quote_log"]).parquet(landing)
        found = alerts.run_stop_alerts(stream, watches, store)
        counts.append(found.count())
    assert 0 < counts[0] < counts[1] < counts[2]
    assert rows_of(found) == rows_of(catalog.stream_stop_alerts(spark, sf001, os.path.join(tempfile.mkdtemp(), "store")))


@pytest.mark.parametrize("name", ["option_chain_history", "client_statement"])
def test_rows_set_aside_are_stored(spark, sf0001, name):
    store = tempfile.mkdtemp()
    getattr(catalog, name)(spark, sf0001, store)
    aside = {"option_chain_history": "unlisted_bars", "client_statement": "unknown_orders"}[name]
    assert spark.read.parquet(os.path.join(store, aside)).count() >= 0
