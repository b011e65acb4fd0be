"""Results do not depend on the session time zone: all exchange times are zoneless wall clock."""

from __future__ import annotations

import pytest

from tests.oracle import rows_of
from tickspark import catalog

JOBS = ["bars_resample", "ohlc_resample", "order_book", "order_history", "order_fill_tracking", "stale_orders",
        "order_fills", "ltp_asof", "opening_gap", "session_change", "bar_tick_reconcile", "leg_exits",
        "intraday_mtm", "weekly_expiry", "active_subscriptions", "stream_order_outcomes", "stream_ohlc"]


@pytest.fixture(scope="module")
def utc_rows(spark, sf001):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return {name: rows_of(getattr(catalog, name)(spark, sf001)) for name in JOBS}


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
@pytest.mark.parametrize("name", JOBS)
def test_same_rows_in_any_session_time_zone(spark, sf001, utc_rows, zone, name):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert rows_of(getattr(catalog, name)(spark, sf001)) == utc_rows[name]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
