"""Times with fractions, missing times, odd JSON bodies and impossible report dates."""

from __future__ import annotations

from datetime import datetime
from tickspark.operators.backtest import session_change
from tickspark.sources.quotes import response_classify


def test_reading_just_after_the_limit_is_left_out(spark):
    rows = [(1, 0, 990001, datetime(2024, 1, 2, 12, 59), 100.0), (2, 0, 990001, datetime(2024, 1, 2, 13, 0, 0, 700000), 200.0)]
    ticks = spark.createDataFrame(rows, "msg_id long, pos int, exchange_instrument_id long, exchange_time timestamp_ntz, price double")
    assert float(session_change(ticks).first()["spot_entry"]) == 100


def test_bodies_are_judged_by_json_alone(spark):
    # Bodies made up for the test.
    bodies = [
        ('{"type":"error","description":"Invalid Token","result":""}', "invalid_token"), ("[]", "ok"), ('{"type":"success"} more', "bad_json"),
        ("{'type':'success'}", "bad_json"), ('{"type":"success"}', "ok"), ('{"type":"succ', "bad_json"),
    ]
    log = spark.createDataFrame([(k, 200, "application/json", body) for k, (body, _) in enumerate(bodies)], "msg_id long, http_status int, content_type string, body string")
    assert {x["msg_id"]: x["class"] for x in response_classify(log).collect()} == {k: x for k, (_, x) in enumerate(bodies)}
