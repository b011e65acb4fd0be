"""Quote decoding and classification, the as-of join, order states and positions."""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tickspark.operators import orders as O
from tickspark.operators import positions as P
from tickspark.sources import quotes as Q

QUOTE_LOG = "msg_id bigint, received_at timestamp_ntz, message_code int, http_status int, content_type string, body string"


def envelope(*quotes: str) -> str:
    return json.dumps({"type": "success", "code": "s-quotes-0001", "description": "Get quotes successfully!",
                       "result": {"mdp": 1501, "listQuotes": list(quotes)}})


def ltp(iid: int, price, ts: str) -> str:
    return json.dumps({"MessageCode": 1501, "ExchangeSegment": 2, "ExchangeInstrumentID": iid,
                       "LastTradedPrice": price, "LastUpdateTime": ts})


@pytest.fixture(scope="module")
def quote_log(spark):
    at = dt.datetime(2024, 1, 2, 10, 0)
    json_ct = "application/json; charset=utf-8"
    # Responses are made up for the test, including the error envelopes and the broken texts.
    rows = [
        (1, at, 1501, 200, json_ct, envelope(ltp(10, 101.5, "2024-01-02T10:00:00"), "{broken", ltp(11, None, "2024-01-02T10:00:00"))),
        (1, at, 1501, 200, json_ct, envelope(ltp(10, 101.5, "2024-01-02T10:00:00"), "{broken", ltp(11, None, "2024-01-02T10:00:00"))),
        (2, at, 1504, 200, "application/json", json.dumps({"type": "success", "result": {"listQuotes": [json.dumps(
            {"MessageCode": 1504, "ExchangeSegment": 1, "ExchangeInstrumentID": 990001, "IndexName": "NIFTY 50",
             "IndexValue": 21725.0, "LastUpdateTime": "2024-01-02T10:00:01"})]}})),
        (3, at, 1501, 401, json_ct, json.dumps({"type": "error", "description": "Invalid Token", "result": {}})),
        (4, at, 1501, 400, json_ct, json.dumps({"type": "error", "description": "Bad Request", "result": {}})),
        (5, at, 1501, 500, json_ct, json.dumps({"type": "error", "description": "Data not available", "result": {}})),
        (6, at, 1501, 502, "text/html", "<html><body>502 Bad Gateway</body></html>"),
        (7, at, 1501, 200, json_ct, '{"type":"success","result":{"listQuotes":["{\\"Mess'),
        (8, at, 1501, 200, None, ""),
        (9, at, 1501, 200, json_ct, json.dumps({"type": "error", "description": "Invalid Token", "result": {}})),
    ]
    return spark.createDataFrame(rows, QUOTE_LOG)


def test_classification_first_rule_wins(quote_log):
    got = {r.msg_id: r["class"] for r in Q.response_classify(quote_log).collect()}
    assert got == {1: "ok", 2: "ok", 3: "invalid_token", 4: "bad_request", 5: "error", 6: "wrong_content_type",
                   7: "bad_json", 8: "wrong_content_type", 9: "invalid_token"}


def test_decode_twice_keeps_siblings_of_a_bad_element(quote_log):
    ticks = {(r.msg_id, r.pos): r for r in Q.quote_parse(quote_log).collect()}
    assert set(ticks) == {(1, 0), (1, 2), (2, 0)}  # the copy of msg 1 counts once, element 1 is broken
    assert ticks[(1, 0)].price == Decimal("101.50") and ticks[(1, 2)].price is None
    assert ticks[(2, 0)].price == Decimal("21725.00") and ticks[(2, 0)].exchange_segment == 1
    assert ticks[(1, 0)].exchange_time == dt.datetime(2024, 1, 2, 10, 0)


def test_ingest_sets_bad_responses_aside(quote_log):
    ticks, aside = Q.quote_ingest_frames(quote_log)
    assert ticks.count() == 3
    assert sorted(r.msg_id for r in aside.collect()) == [3, 4, 5, 6, 7, 8, 9]


def brute_asof(requests, ticks):
    out = {}
    for rid, key, t in requests:
        best = None
        for key2, t2, o, v in ticks:
            if key2 == key and t2 <= t and (best is None or (t2, o) > best[:2]):
                best = (t2, o, v)
        out[rid] = best[2] if best else None
    return out


ORDER_EVENTS = (
    "event_id bigint, app_order_id bigint, client_id string, exchange_segment string, exchange_instrument_id bigint, "
    "order_side string, order_type string, product_type string, time_in_force string, order_quantity int, "
    "order_status string, cumulative_quantity int, order_average_traded_price string, last_update_datetime string, "
    "order_generated_datetime string, cancel_reject_reason string, order_unique_identifier string, "
    "order_price decimal(12,2), polled_at timestamp_ntz"
)


def event(eid, oid, status, cum, price, upd, polled, qty=50):
    return (eid, oid, "FC1", "NSEFO", 35000, "SELL", "MARKET", "MIS", "DAY", qty, status, cum, price, upd,
            upd, "", "1_1_0", Decimal("0"), polled)


@pytest.fixture(scope="module")
def events(spark):
    def s(sec):
        return dt.datetime(2024, 2, 5, 10, 0, 0) + dt.timedelta(seconds=sec)

    rows = [
        event(1, 100, "PendingNew", 0, "", "2024-02-05T10:00:00", s(0.5)),
        event(2, 100, "New", 0, "", "2024-02-05T10:00:00.120", s(1)),
        event(3, 100, "New", 0, "", "2024-02-05T10:00:00+05:30", s(2)),
        event(4, 100, "Filled", 50, "1,234.50", "2024-02-05T10:00:05.400", s(6)),
        event(5, 100, "Filled", 50, "1,234.50", "2024-02-05T10:00:05", s(8)),
        event(6, 101, "PendingNew", 0, "", "2024-02-05T10:00:00", s(0)),
        event(7, 101, "New", 0, "", "2024-02-05T10:00:00", s(2)),
        event(8, 101, "New", 0, "", "2024-02-05T10:00:40", s(40)),
        event(9, 102, "New", 0, "", "2024-02-05T10:00:00", s(0)),
        event(10, 102, "Cancelled", 0, "", "2024-02-05T10:00:29", s(29)),
        event(11, 103, "New", 0, "", "2024-02-05T10:00:00", s(0)),
        event(12, 103, "Filled", 50, "99.00", "2024-02-05T10:00:31", s(31)),
        event(13, 104, "New", 0, "", "2024-02-05T10:00:00", s(0)),
    ]
    return spark.createDataFrame(rows, ORDER_EVENTS)


def test_order_book_latest_state(events):
    got = {r.app_order_id: r for r in O.order_book(events).collect()}
    assert got[100].order_status == "Filled" and got[100].average_price == Decimal("1234.50")
    assert got[100].last_update == dt.datetime(2024, 2, 5, 10, 0, 5)
    assert got[101].order_status == "New" and got[101].average_price is None


def test_order_history_collapses_repeated_polls(events):
    got = [(r.seq, r.order_status, r.previous_status) for r in O.order_history(events).filter("app_order_id = 100")
           .orderBy("seq").collect()]
    assert got == [(1, "PendingNew", None), (2, "New", "PendingNew"), (3, "Filled", "New")]


def test_fill_tracking_outcomes(events):
    got = {r.app_order_id: (r.outcome, r.fill_price) for r in O.order_fill_tracking(events).collect()}
    assert got == {100: ("filled", Decimal("1234.50")), 101: ("timed_out", None), 102: ("cancelled", None),
                   103: ("timed_out", None), 104: ("open", None)}


def test_stale_orders(events):
    got = {r.app_order_id: r.status_at_timeout for r in O.stale_orders(events).collect()}
    assert got == {101: "New", 102: "New", 103: "New", 104: "New"}  # 102 was cancelled after the budget
    assert O.stale_orders(events, as_of=dt.datetime(2024, 2, 5, 10, 0, 20)).count() == 0


def test_trade_book_and_fills(spark, events):
    assert sorted(r.app_order_id for r in O.trade_book(events).collect()) == [100, 103]
    ids = spark.createDataFrame([(100,), (101,), (555,)], "order_id bigint")
    got = {r.order_id: (r.traded_price, r.traded_at) for r in O.order_fills(ids, events).collect()}
    assert got == {100: (Decimal("1234.50"), dt.datetime(2024, 2, 5, 10, 0, 5)), 101: (None, None), 555: (None, None)}


def test_order_tickets(spark):
    intents = spark.createDataFrame(
        [(1, 35000, "buy", 50, Decimal("0"), "FO"), (2, 22, "sell", 10, Decimal("101.5"), "eq"), (3, 7, "sell", 1, None, "fo")],
        "app_order_id bigint, symbol bigint, txn string, qty int, sl decimal(12,2), xseg string")
    got = {r.app_order_id: (r.exchange_segment, r.order_type, r.order_side, r.stop_price)
           for r in O.order_tickets(intents).collect()}
    assert got == {1: ("NSEFO", "MARKET", "BUY", Decimal("0.00")), 2: ("NSECM", "StopMarket", "SELL", Decimal("101.50")),
                   3: ("NSEFO", "MARKET", "SELL", Decimal("0.00"))}


POSITIONS = (
    "id bigint, strategy_id bigint, broker_id bigint, order_id bigint, exchange string, instrument string, "
    "underlying string, expiry string, instrument_type string, strike int, option_type string, txn_type string, "
    "condition_type string, quantity int, run_counter int, product_type string, deployment_type string, "
    "entry_date timestamp_ntz, created_at timestamp_ntz, traded_price decimal(10,2), amount decimal(12,1)"
)


def fill(i, oid, txn, qty, price, day, product="MIS  ", deploy="LIVE      ", cond="ENTRY  "):
    at = dt.datetime(2024, 3, day, 10, 0)
    return (i, 7, 2, oid, "NSEFO  ", "NIFTY2431421700PE   ", "NIFTY  ", "14-03-2024", "OPTIDX", 21700, "PE", txn,
            cond, qty, 1, product, deploy, at, at, price, Decimal(qty) * price if price is not None else Decimal("0"))


@pytest.fixture(scope="module")
def positions(spark):
    rows = [
        fill(1, 500, "S ", 100, Decimal("10.00"), 13),
        fill(2, 500, "S ", 100, Decimal("10.00"), 13),        # inserted twice under a new id
        fill(3, 501, "B ", 40, Decimal("12.00"), 13, cond="EXIT   "),
        fill(4, None, "B ", 10, Decimal("9.00"), 14, deploy="PAPER     "),
        fill(5, 502, "S ", 30, None, 29),                     # after the default as_of
        fill(6, 503, "B ", 20, Decimal("8.00"), 14, product="NRML "),
    ]
    return spark.createDataFrame(rows, POSITIONS)


def test_daywise_sums_to_netwise(positions):
    day = P.positions_daywise(positions).collect()
    net = {(r.instrument, r.product_type): r for r in P.positions_netwise(positions).collect()}
    mis = net[("NIFTY2431421700PE", "MIS")]
    assert (mis.net_qty, mis.cash) == (-50, Decimal("430.0"))  # 1000 sold, 480 + 90 bought
    sums = {}
    for r in day:
        if r.day <= dt.date(2024, 3, 28):
            k = (r.instrument, r.product_type)
            sums[k] = sums.get(k, 0) + r.net_qty
    assert {k: v.net_qty for k, v in net.items()} == sums


def test_squareoff_and_convert(spark, positions):
    net = P.positions_netwise(positions)
    req = net.select(*P.POSITION_KEY).withColumn("percent", F.lit(75))
    got = {r.product_type: (r.side, r.qty) for r in P.squareoff_quantities(net, req).collect()}
    assert got == {"MIS": ("BUY", 37), "NRML": ("SELL", 15)}
    moves = spark.createDataFrame([(7, 2, "NIFTY2431421700PE", "MIS", "NRML", -50)],
                                  "strategy_id bigint, broker_id bigint, instrument string, from_product string, "
                                  "to_product string, qty bigint")
    after = {r.product_type: r.net_qty for r in P.position_convert(net, moves).collect()}
    assert after == {"MIS": 0, "NRML": -30}


def test_run_pnl_live_and_paper_apart(positions):
    got = {r.deployment_type: (r.pnl, r.fills) for r in P.run_pnl(positions).collect()}
    assert got["LIVE"] == (Decimal("1000.0") + Decimal("0.0") - Decimal("480.0") - Decimal("160.0"), 4)
    assert got["PAPER"] == (Decimal("-90.0"), 1)


def test_fill_reconciliation(spark, positions, events):
    book = spark.createDataFrame(
        [(500, 1, "SELL", 100, "Filled", 100, Decimal("10.00"), None),
         (501, 1, "BUY", 40, "Filled", 40, Decimal("12.50"), None),
         (503, 1, "BUY", 20, "New", 0, None, None)],
        "app_order_id bigint, exchange_instrument_id bigint, order_side string, order_quantity int, "
        "order_status string, cumulative_quantity int, average_price decimal(12,2), last_update timestamp_ntz")
    got = {r.id: r.status for r in P.fill_reconciliation(positions, book).collect()}
    assert got == {1: "match", 2: "match", 3: "price_mismatch", 5: "order_missing", 6: "not_filled"}


def test_stop_levels_by_side(spark, positions):
    params = spark.createDataFrame(
        [(2, 7, Decimal("30.00"), None), (1, 7, Decimal("30.00"), Decimal("50.00"))],
        "id bigint, strategy_id bigint, stop_loss decimal(7,2), target decimal(7,2)")
    got = {r.id: (r.stop, r.target_level) for r in P.stop_levels(positions, params).collect()}
    assert got[1] == (Decimal("13.00"), Decimal("5.00"))
    assert got[6] == (Decimal("5.60"), Decimal("12.00"))


def test_short_leg_stop_rounds_half_up(spark):
    from tickspark.operators.backtest import leg_pnl

    entry = Decimal("370.05")
    stop = (entry * Decimal("1.30")).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
    assert stop == Decimal("481.07")
    exits = spark.createDataFrame([("SELL", 1, 25, entry, stop)],
                                  "side string, lots int, lot_size int, entry_price decimal(12,2), exit_price decimal(12,2)")
    assert leg_pnl(exits).collect()[0].leg_pnl == Decimal("-2775.50")


def test_squareoff_exact_and_daywise(spark, positions):
    day = P.positions_daywise(positions)
    req = spark.createDataFrame(
        [(7, 2, "NIFTY2431421700PE", "MIS", dt.date(2024, 3, 13), None, 500),
         (7, 2, "NIFTY2431421700PE", "NRML", dt.date(2024, 3, 14), 50, None)],
        "strategy_id bigint, broker_id bigint, instrument string, product_type string, day date, percent int, "
        "quantity bigint")
    got = {(r.product_type, r.day): (r.side, r.qty) for r in P.squareoff_quantities(day, req).collect()}
    # 60 sold net on the 13th (exact 500 is capped), 20 bought on the 14th (half of it)
    assert got == {("MIS", dt.date(2024, 3, 13)): ("BUY", 60), ("NRML", dt.date(2024, 3, 14)): ("SELL", 10)}


def test_holdings_are_positive_cash_positions(spark):
    rows = [fill(1, 900, "B ", 10, Decimal("100.00"), 13), fill(2, 901, "B ", 5, Decimal("50.00"), 13),
            fill(3, 902, "S ", 5, Decimal("55.00"), 14)]
    rows = [(r[0], r[1], r[2], r[3], "NSECM  " if r[0] < 3 else "NSEFO  ", "ABC-EQ" if r[0] == 1 else "XYZ-EQ") + r[6:]
            for r in rows]
    got = {r.instrument: r.net_qty for r in P.holdings(spark.createDataFrame(rows, POSITIONS)).collect()}
    assert got == {"ABC-EQ": 10, "XYZ-EQ": 5}


@pytest.mark.parametrize("bucket", ["second", "minute", "day"])
def test_order_history_does_not_depend_on_bucket(spark, sf001, bucket):
    from tests.oracle import rows_of
    from tickspark.sources.tables import Tables

    ev = Tables(spark, sf001).order_events
    assert rows_of(O.order_history(ev, bucket=bucket)) == rows_of(O.order_history(ev, bucket="year"))
