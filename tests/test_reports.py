"""Report metrics on the sample short-straddle backtest: 22 trading days, 14 May to 14 June 2021."""

from __future__ import annotations

import datetime as dt

import pytest

from tickspark.operators import reports as RM

# Day profits and stopped legs of the sample report, in date order.
PROFITS = [823, 263, 678, 790, 2525, 980, 1813, -171, 20, 1275, 653, 523, 866, 879, -1361,
           -773, -507, 1088, 3017, 1214, 810, 846]
STOPS = [0, 1, 0, 0, 1, 1, 1, 1, 1, 1, 0, 0, 0, 1, 2, 1, 0, 0, 1, 1, 0, 1]
EXPIRIES = [dt.date(2021, 5, 20), dt.date(2021, 5, 27), dt.date(2021, 6, 3), dt.date(2021, 6, 10),
            dt.date(2021, 6, 17)]


def trading_days():
    d, out = dt.date(2021, 5, 14), []
    while d <= dt.date(2021, 6, 14):
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


@pytest.fixture(scope="module")
def days(spark):
    rows = [(1, d, p, 2, s) for d, p, s in zip(trading_days(), PROFITS, STOPS)]
    return spark.createDataFrame(rows, "report_id bigint, date date, profit bigint, legs int, stopped_legs int")


def test_sample_has_22_days():
    assert len(trading_days()) == 22


def test_pnl_summary(days):
    r = RM.pnl_summary(days).collect()[0]
    assert (r.days, r.total, r.mean_day, r.best, r.worst) == (22, 16251, 738, 3017, -1361)
    assert (r.wins, r.win_mean, r.losses, r.loss_mean) == (18, 1059, 4, -703)
    assert str(r.win_pct) == "81.82"


def test_max_drawdown(days):
    r = RM.max_drawdown(days).collect()[0]
    assert r.max_drawdown == -2641
    assert r.trough_date == dt.date(2021, 6, 7)
    assert r.peak_date == dt.date(2021, 6, 2)


def test_streaks(days):
    r = RM.streaks(days).collect()[0]
    assert (r.win_streak, r.loss_streak) == (7, 3)


def test_stop_hit_histogram(days):
    got = {r.k: r.days for r in RM.stop_hit_histogram(days).collect()}
    assert got == {0: 9, 1: 12, 2: 1}


def test_monthly_pnl(days):
    r = RM.monthly_pnl(days).collect()[0]
    assert (r.year, r.m05, r.m06, r.m01, r.total) == (2021, 10172, 6079, 0, 16251)


def test_expiry_pnl(spark, days):
    index = spark.createDataFrame([(1, "BANKNIFTY")], "report_id bigint, underlying string")
    listed = spark.createDataFrame([("BANKNIFTY", e) for e in EXPIRIES] + [("NIFTY", dt.date(2021, 5, 19))],
                                   "underlying string, expiry date")
    got = {r.expiry: (r.profit, r.days) for r in RM.expiry_pnl(days, index, listed).collect()}
    assert got[dt.date(2021, 5, 20)] == (5079, 5)
    assert [got[e][1] for e in EXPIRIES] == [5, 5, 5, 5, 2]
    assert sum(p for p, _ in got.values()) // len(got) == 3250


def test_zero_day_ends_both_runs(spark):
    rows = [(7, dt.date(2024, 1, i), p) for i, p in zip(range(1, 8), [5, 5, 0, 5, -1, -1, 0])]
    d = spark.createDataFrame(rows, "report_id bigint, date date, profit bigint")
    r = RM.streaks(d).collect()[0]
    assert (r.win_streak, r.loss_streak) == (2, 2)


def test_drawdown_never_below_peak(spark):
    d = spark.createDataFrame([(3, dt.date(2024, 1, 1), 10), (3, dt.date(2024, 1, 2), 5)],
                              "report_id bigint, date date, profit bigint")
    r = RM.max_drawdown(d).collect()[0]
    assert (r.max_drawdown, r.trough_date, r.peak_date) == (0, None, None)


# Report lines in the exported layout. Every date and figure is invented for the test.
LINES = [
    "POSITIONS",
    "",
    "Lot Size, Action Type, Segment, Option Type, Target Profit, Stop Loss, Index, Expiry Type",
    "3,BUY,Options,PUT,,45 %,Nifty,Weekly",
    "3,BUY,Options,CALL,NA,45 %,Nifty,Weekly",
    "",
    "Entry Time,10:10,,Exit Time,12:40",
    "Max Drawdown,₹ 777,,Days,8 Days",
    "Date,Profit,Max Profit/Loss,Nifty Gap Up/Down,India VIX,Nifty Prev Day H/L,Spot Change,(1) leg,(2) leg",
    "07 Mar 2023 (Tue),111,222/-33,-4.50 (-0.03%),12.30 - 12.10,-,40.00 (17000.00-17040.00),"
    "60.00 (80.0-60.0 = -20.00) 17000PE,51.00 (90.0-73.0 = -17.00) 17000CE",
    "09 Mar 2023 (Thu),-64,70/-80,3.00 (0.02%),-,Day Open > PDH,-6.00 (17100.00-17094.00),"
    "-90.00 (50.0-80.0 = 30.00) 17100PE 11:22:33,26.00 (44.0-35.0 = -9.00) 17100CE",
    "Date,Profit,Max Profit/Loss,Nifty Gap Up/Down,India VIX,Nifty Prev Day H/L,Spot Change,(1) leg,(2) leg",
    "09 Mar 2023 (Thu),555,0/0,0 (0%),-,-,0 (1-1),1 (1-1 = 0) 1PE,1 (1-1 = 0) 1CE",
    "10 Mar 2023 (Fri),oops,0/0,0 (0%),-,-,0 (1-1),broken leg",
    "",
]


@pytest.fixture(scope="module")
def report_lines(spark):
    rows = [(5, "sample.csv", i + 1, line) for i, line in enumerate(LINES)]
    rows.append(rows[3])  # a copy of one line, as a re-landed file would hold
    return spark.createDataFrame(rows, "report_id bigint, file_name string, line_no int, line string")
