"""Round trips, instrument history, volatility, feed health and walk-forward choice against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import random
import tempfile
from collections import Counter, deque
from decimal import Decimal as D

import numpy as np
from pyspark.sql import functions as F

from tests.oracle import rows_of
from tests.test_market_jobs import at, table
from tickspark import catalog
from tickspark.operators import feed_health, round_trips
from tickspark.operators.backtest import walk_forward
from tickspark.plans import instrument_history as IH
from tickspark.sources.tables import Tables


# --- round trips -----------------------------------------------------------------------------------

def plain_round_trips(fills):
    """Match fills one after another; a book's open fills wait in a queue."""
    found, books = Counter(), {}
    for f in sorted(fills, key=lambda f: (f["entry_date"], f["id"])):
        waiting, left = books.setdefault((f["strategy_id"], f["instrument"]), deque()), f["quantity"]
        while left and waiting and waiting[0][0]["txn_type"] != f["txn_type"]:
            o, n = waiting.popleft()
            taken = min(n, left)
            left -= taken
            if n > taken:
                waiting.appendleft((o, n - taken))
            sign = 1 if o["txn_type"] == "B" else -1
            known = f["traded_price"] is not None and o["traded_price"] is not None
            found[o["id"], f["id"], o["txn_type"], taken, sign * (f["traded_price"] - o["traded_price"]) * taken if known else None] += 1
        if left:
            waiting.append((f, left))
    for waiting in books.values():
        for o, n in waiting:
            found[o["id"], None, o["txn_type"], n, None] += 1
    return found


def test_fills_are_matched_oldest_first(spark):
    rng = random.Random(4)
    base = {"broker_id": 1, "run_counter": 1, "deployment_type": "LIVE  ", "product_type": "MIS", "order_id": None}
    fills = [base | {"id": k, "strategy_id": rng.randrange(4), "instrument": rng.choice("XY"), "txn_type": rng.choice("BS"), "quantity": rng.randrange(1, 9),
                     "traded_price": D(rng.randrange(50, 90)) if rng.random() > 0.1 else None, "entry_date": at(f"02 10:{rng.randrange(60):02}:00")} for k in range(300)]
    ignored = [base | {"id": 900, "strategy_id": 1, "instrument": "X", "txn_type": "B", "quantity": 0, "entry_date": at("02 09:00:00")}]
    rows = round_trips.trade_round_trips(table(spark, "positions", fills + ignored)).collect()
    assert Counter((r.open_id, r.close_id, r.side, r.quantity, r.profit) for r in rows) == plain_round_trips(fills)


def test_each_fill_is_used_up(spark, sf001):
    trips = catalog.trade_round_trips(spark, sf001)
    used = trips.select(F.explode(F.array("open_id", "close_id")).alias("id"), "quantity").where("id is not null").groupBy("id").agg(F.sum("quantity").alias("used"))
    fills = round_trips.opened_and_closed(Tables(spark, sf001).positions)
    wrong = fills.join(used, "id", "full_outer").where("not (used <=> quantity)")
    assert fills.count() > 100 and wrong.count() == 0


# --- instrument history ------------------------------------------------------------------------------

def plain_history(rows):
    """Runs of equal terms, snapshot by snapshot."""
    snapshots, terms = {}, {}
    for r in rows:
        snapshots.setdefault(r.exchange_segment, set()).add(r.snapshot_date)
        terms[r.exchange_segment, r.exchange_instrument_id, r.snapshot_date] = [r[c] for c in IH.TERMS]
    found = Counter()
    for segment, instrument in {k[:2] for k in terms}:
        last = run = None
        for day in [*sorted(snapshots[segment]), None]:
            now = terms.get((segment, instrument, day))
            if now and last:
                now = [b if a is None else a for a, b in zip(now, last, strict=True)]
            if run and now != last:
                found[segment, instrument, run[0], day, run[1], *last] += 1
                run = None
            if now and not run:
                run = (day, "changed" if last else "listed")
            last = now
    return found


def test_history_grows_with_each_snapshot(spark):
    # Invented instruments, whose terms change, are cut short, or which are away for a while; segments differ in their dates.
    rng = random.Random(6)
    rows = []
    for segment, step in (("NSEFO", 7), ("NSECM", 14)):
        for week in range(0, 84, step):
            rows += [(segment, k, dt.date(2024, 1, 1) + dt.timedelta(days=week), rng.choice(["A", "A", "A", None]), "d", None, D("0.05"), rng.choice([5, 5, 5, 9, None]), 1)
                     for k in range(60) if rng.random() > 0.2]
    ddl = "exchange_segment string, exchange_instrument_id long, snapshot_date date, name string, description string, series string, tick_size decimal(12,2), lot_size int, freeze_qty int"
    master = spark.createDataFrame(rows, ddl)
    expected = plain_history(master.collect())
    once = IH.instrument_history_job(spark, master, tempfile.mkdtemp())
    assert rows_of(once) == Counter({tuple(x.normalize() if isinstance(x, D) else x for x in k): n for k, n in expected.items()})
    assert {r.change for r in once.collect()} == {"listed", "changed"}
    store, days = tempfile.mkdtemp(), sorted({r[2] for r in rows})
    for lo, hi in ((0, 1), (0, 2), (2, 5), (1, 3), (5, len(days))):
        grown = IH.instrument_history_job(spark, master.where(F.col("snapshot_date").isin(days[lo:hi])), store)
    assert rows_of(grown) == rows_of(once)


# --- volatility --------------------------------------------------------------------------------------


def test_every_listed_bar_has_a_row(spark, sf001):
    rows = catalog.option_volatility_history(spark, sf001).checkpoint()
    assert rows.count() == rows.select("name", "datetime").distinct().count() > 1000
    good = rows.where("volatility is not null")
    assert good.where("spot is null or delta = 0 or volatility <= 0 or (option_type = 'CE') != (delta > 0)").count() == 0 and good.count() > 0


# --- feed health -------------------------------------------------------------------------------------

def test_delays_and_silence(spark):
    def response(k, received, *times, ok=True):
        quotes = [json.dumps({"MessageCode": 1501, "ExchangeSegment": 2, "ExchangeInstrumentID": 7, "LastTradedPrice": 1, "LastUpdateTime": t}) for t in times]
        body = json.dumps({"type": "success", "result": {"listQuotes": quotes}}) if ok else ""
        return {"msg_id": k, "received_at": at(received), "http_status": 200, "content_type": "application/json", "body": body}

    log = [response(1, "02 09:15:00.5", "2024-01-02T09:15:00"), response(1, "02 09:15:00.5", "2024-01-02T09:15:00"),
           response(2, "02 12:15:00.25", "2024-01-02T12:15:00", "2024-01-02T12:14:58", None), response(3, "02 12:15:00.75"),
           response(4, "02 13:00:00", ok=False), response(5, "02 15:15:00.75"), response(6, "03 16:00:00"), response(7, "04 10:00:00", ok=False)]
    rows = feed_health.quote_feed_health(feed_health.response_delays(table(spark, "quote_log", log))).collect()
    assert {r.date.day: tuple(r)[1:] for r in rows} == {
        2: (5, 1, 3, D("0.5"), D("2.25"), at("02 12:15:00.75"), D(10800)),
        3: (1, 0, 0, None, None, at("03 09:15:00"), D(22500)), 4: (1, 1, 0, None, None, at("04 09:15:00"), D(22500)),
    }


def test_feed_health_of_all_days(spark, sf001):
    responses = feed_health.response_delays(Tables(spark, sf001).quote_log).collect()
    days = {r.date: r for r in catalog.quote_feed_health(spark, sf001).collect()}
    assert set(days) == {r.received_at.date() for r in responses}
    for day, row in days.items():
        own = [r for r in responses if r.received_at.date() == day]
        delays = np.array([d for r in own for d in r.delays or ()]) / 1e6
        assert (row.responses, row.failed, row.ticks) == (len(own), sum(not r.ok for r in own), len(delays))
        for found, p in ((row.delay_p50, 50), (row.delay_p99, 99)):
            assert np.isclose(delays, float(found)).any()
            assert 100 * np.mean(delays < float(found) - 1e-7) <= p + 0.5 and 100 * np.mean(delays <= float(found) + 1e-7) >= p - 0.5
        start, end = (dt.datetime.combine(day, t) for t in (dt.time(9, 15), dt.time(15, 30)))
        times = sorted([start, end, *(r.received_at for r in own if r.ok and start <= r.received_at <= end)])
        longest, since = max(((b - a, a) for a, b in zip(times, times[1:])), key=lambda x: (x[0], -x[1].timestamp()))
        assert (row.silence_start, float(row.silence_seconds)) == (since, longest.total_seconds())


# --- walk forward ------------------------------------------------------------------------------------

def test_choice_follows_the_month_before(spark):
    d = dt.date
    days = [(1, d(2024, 1, 5), 10), (1, d(2024, 1, 8), -3), (2, d(2024, 1, 5), 7), (3, d(2024, 1, 5), 99), (1, d(2024, 2, 5), -5), (2, d(2024, 2, 5), 20),
            (2, d(2024, 3, 5), 1), (4, d(2024, 1, 5), 1), (5, d(2024, 2, 5), 50), (5, d(2024, 4, 5), 50)]
    sets = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, 3), (5, 3), (6, 1)], "params_id long, strategy_id long")
    rows = walk_forward(spark.createDataFrame(days, "params_id long, date date, profit long"), sets).collect()
    assert {(r.strategy_id, r.month.month): tuple(r)[2:] for r in rows} == {
        (1, 2): (1, 7, -5, 20, 2),  # both earned 7 in January: the lower id
        (1, 3): (2, 20, 1, 1, 2),
        (3, 2): (4, 1, None, 50, 1),
    }
