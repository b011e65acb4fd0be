"""Streams against their batch twins, restarts from checkpoints, and rerun-safe writes."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.oracle import rows_of
from tickspark import catalog
from tickspark.operators import ticks as TK
from tickspark.plans import master_load as ML
from tickspark.plans import quote_load as QL
from tickspark.schemas import TABLE_DDL
from tickspark.sources import quotes as Q
from tickspark.sources.tables import Tables
from tickspark.streaming import orders as SO
from tickspark.streaming import quotes as SQ
from tickspark.streaming.runner import run_to_parquet


def scratch() -> str:
    return tempfile.mkdtemp(prefix="tickspark-test-")


def append_file(df, folder: str, seq: int) -> None:
    """Append ``df`` as one file whose modification time orders it as the ``seq``-th arrival."""
    before = set(os.listdir(folder)) if os.path.exists(folder) else set()
    df.coalesce(1).write.mode("append").parquet(folder)
    for name in set(os.listdir(folder)) - before:
        if name.endswith(".parquet"):
            os.utime(os.path.join(folder, name), (1_700_000_000 + seq, 1_700_000_000 + seq))


def write_in_parts(df, folder: str, parts: int, order: str) -> None:
    """Write ``df`` as ``parts`` files in ``order``, the way a landing folder fills up."""
    rows = df.orderBy(order).collect()
    size = max(1, len(rows) // parts + 1)
    spark = df.sparkSession
    for seq, i in enumerate(range(0, len(rows), size)):
        append_file(spark.createDataFrame(rows[i:i + size], df.schema), folder, seq)


def final_rows(spark, folder: str, keys: list[str]) -> list[tuple]:
    """Keys of all rows that were stored as final, by every run."""
    stored = spark.read.parquet(os.path.join(folder, "results")).where("cast(done as boolean)")
    return [tuple(r) for r in stored.select(*keys).collect()]


def test_stream_candles_equal_batch_twin(spark, sf001):
    """Over two runs: finished candles are stored once, open ones go on."""
    src, folder = os.path.join(scratch(), "quote_log"), scratch()
    log = Tables(spark, sf001).quote_log
    cut = log.agg(F.expr("percentile_approx(received_at, 0.5)")).first()[0]
    counts = []
    for part in (F.col("received_at") < cut, F.col("received_at") >= cut):
        write_in_parts(log.filter(part), src, 2, "received_at")
        stream = spark.readStream.schema(TABLE_DDL["quote_log"]).option("maxFilesPerTrigger", 1).parquet(src)
        live = SQ.run_candles(SQ.stream_ticks(stream, delay="1 minute"), folder)
        finished = final_rows(spark, folder, SQ.CANDLE_KEY)
        assert len(finished) == len(set(finished))
        counts.append(len(finished))
    assert 0 < counts[0] < counts[1]
    twin = {(r.exchange_instrument_id, r.window_start): r for r in SQ.candles(Q.quote_parse(spark.read.parquet(src))).collect()}
    rows = live.collect()
    got = {(r.exchange_instrument_id, r.window_start): r for r in rows}
    assert len(got) == len(rows) and set(got) <= set(twin)
    differing = [k for k in twin if got.get(k) != twin[k]]
    # only ticks that arrived behind the watermark are missing, so windows lose ticks, never gain them
    assert all(k not in got or got[k].ticks < twin[k].ticks for k in differing)
    assert len(differing) < 0.05 * len(twin)


def test_stream_drops_ticks_behind_the_watermark(spark):
    base = dt.datetime(2024, 1, 2, 10, 0)
    folder = os.path.join(scratch(), "ticks")

    def body(iid, price, ts):
        inner = ('{\\"MessageCode\\":1501,\\"ExchangeSegment\\":2,\\"ExchangeInstrumentID\\":%d,'
                 '\\"LastTradedPrice\\":%s,\\"LastUpdateTime\\":\\"%s\\"}') % (iid, price, ts.isoformat())
        return '{"type":"success","result":{"listQuotes":["%s"]}}' % inner

    batches = [
        [(1, base, body(7, 10, base)), (2, base, body(7, 11, base + dt.timedelta(seconds=30)))],
        [(3, base, body(7, 12, base + dt.timedelta(minutes=30)))],
        [(6, base, body(7, 12, base + dt.timedelta(minutes=31)))],
        # 30 minutes late; late rows are judged against the previous batch's watermark
        [(4, base, body(7, 99, base + dt.timedelta(seconds=10)))],
        [(5, base, body(7, 13, base + dt.timedelta(minutes=50)))],
    ]
    for seq, rows in enumerate(batches):
        append_file(spark.createDataFrame([(m, r, 1501, 200, "application/json", b) for m, r, b in rows],
                                          TABLE_DDL["quote_log"]), folder, seq)
    stream = spark.readStream.schema(TABLE_DDL["quote_log"]).option("maxFilesPerTrigger", 1).parquet(folder)
    out = run_to_parquet(SQ.candles(SQ.stream_ticks(stream, delay="10 minutes")), scratch(), "late_test")
    got = {r.window_start: (r.high, r.ticks) for r in spark.read.parquet(out).collect()}
    assert got[base] == (Decimal("11.00"), 2)  # the late 99 never reached the closed window


def test_subscribed_ticks_keep_old_exchange_times(spark, sf001):
    """The log arrives file by file in the order received; no tick is lost for being old."""
    src = os.path.join(scratch(), "quote_log")
    write_in_parts(Tables(spark, sf001).quote_log, src, 6, "received_at")
    stream = spark.readStream.schema(TABLE_DDL["quote_log"]).option("maxFilesPerTrigger", 1).parquet(src)
    spans = SQ.subscribed_spans(Tables(spark, sf001).subscription_actions)
    ticks = SQ.stream_ticks(stream, delay="1 second", event_time="received_at")
    out = spark.read.parquet(run_to_parquet(SQ.subscribed_ticks(ticks, spans), scratch(), "subscribed_test"))
    twin = SQ.subscribed_ticks(Q.quote_parse(spark.read.parquet(src)), spans)
    assert sorted(map(str, out.collect())) == sorted(map(str, twin.collect())) and not out.isEmpty()


def test_stream_restart_neither_loses_nor_repeats(spark, sf001):
    src = os.path.join(scratch(), "quote_log")
    log = Tables(spark, sf001).quote_log
    cut = log.agg(F.expr("percentile_approx(received_at, 0.5)")).first()[0]
    log.filter(F.col("received_at") < cut).coalesce(1).write.parquet(src)
    sink = scratch()

    def stream():
        return spark.readStream.schema(TABLE_DDL["quote_log"]).parquet(src)

    run_to_parquet(SQ.candles(SQ.stream_ticks(stream(), delay="1 minute")), sink, "restart_test")
    log.filter(F.col("received_at") >= cut).coalesce(1).write.mode("append").parquet(src)
    out = run_to_parquet(SQ.candles(SQ.stream_ticks(stream(), delay="1 minute")), sink, "restart_test")
    streamed = spark.read.parquet(out).select(*SQ.CANDLE_COLUMNS)
    keys = [(r.exchange_instrument_id, r.window_start) for r in streamed.collect()]
    assert len(keys) == len(set(keys))


def test_order_outcome_stream_equals_batch_twin(spark, sf001):
    events = Tables(spark, sf001).order_events
    src, folder = os.path.join(scratch(), "order_events"), scratch()
    write_in_parts(events, src, 3, "polled_at")
    stream = spark.readStream.schema(TABLE_DDL["order_events"]).option("maxFilesPerTrigger", 1).parquet(src)
    outcomes = SO.run_order_outcomes(stream, folder, delay="10 minutes")
    assert rows_of(outcomes) == rows_of(SO.order_outcomes(events).drop("first_poll"))
    final = final_rows(spark, folder, ["app_order_id"])
    assert 0.9 * outcomes.count() < len(final) == len(set(final))


def test_an_order_polled_days_later_keeps_its_outcome(spark):
    def poll(k, order, when, status, price=""):
        return {"event_id": k, "app_order_id": order, "polled_at": dt.datetime.fromisoformat(when), "order_status": status,
                "order_average_traded_price": price, "last_update_datetime": when}

    parts = [
        [poll(1, 1, "2024-01-02T10:00:00", "New"), poll(2, 2, "2024-01-02T10:00:00", "New"), poll(3, 2, "2024-01-02T10:00:09", "Filled", "1,200.5")],
        [poll(4, 3, "2024-01-02T11:00:00", "New")],
        [poll(5, 1, "2024-01-05T09:00:00", "Filled", "7"), poll(6, 2, "2024-01-05T09:00:00", "Filled", "8"), poll(7, 3, "2024-01-02T11:00:05", "Filled", "9")],
        [poll(8, 4, "2024-01-09T09:00:00", "New")],
    ]
    src, folder, counts = os.path.join(scratch(), "order_events"), scratch(), []
    columns = [f.name for f in spark.createDataFrame([], TABLE_DDL["order_events"]).schema]
    for seq, part in enumerate(parts):
        append_file(spark.createDataFrame([tuple(r.get(c) for c in columns) for r in part], TABLE_DDL["order_events"]), src, seq)
        outcomes = SO.run_order_outcomes(spark.readStream.schema(TABLE_DDL["order_events"]).parquet(src), folder)
        final = [k for k, in final_rows(spark, folder, ["app_order_id"])]
        assert len(final) == len(set(final))
        counts.append(len(final))
    got = {r.app_order_id: (r.outcome, r.fill_price) for r in outcomes.collect()}
    assert got == {1: ("timed_out", None), 2: ("filled", Decimal("1200.50")), 3: ("filled", Decimal(9)), 4: ("timed_out", None)}
    assert counts[1] >= 2 and counts[-1] == 3


def test_dense_ids_follow_sparse_keys(spark):
    from tickspark.operators.integrity import dense_ids

    keys = [k * 10**12 - 7 * k * k for k in range(-150, 150)]
    df = spark.createDataFrame([(k,) for k in keys], "old long").repartition(5)
    for start in (1, 9_000_000_000):
        rows = sorted((r.old, r.id) for r in dense_ids(df, "old", start).collect())
        assert [i for _, i in rows] == list(range(start, start + len(keys)))
    plan = dense_ids(df, "old", 1)._jdf.queryExecution().toString()
    assert "Window" not in plan


def test_subscribed_ticks_match_brute_force(spark):
    base = dt.datetime(2024, 1, 2, 9, 0)
    actions = spark.createDataFrame(
        [(1, base, "FC1", 2, 10, 1501, "subscribe"),
         (2, base + dt.timedelta(hours=1), "FC2", 2, 10, 1501, "unsubscribe"),
         (3, base + dt.timedelta(days=2), "FC1", 2, 10, 1501, "subscribe"),
         (4, base + dt.timedelta(days=2), "FC1", 2, 10, 1501, "unsubscribe"),  # same instant, greater id wins
         (5, base + dt.timedelta(days=3), "FC1", 2, 11, 1501, "subscribe")],
        TABLE_DDL["subscription_actions"])
    times = [base - dt.timedelta(minutes=1), base, base + dt.timedelta(minutes=30), base + dt.timedelta(hours=2),
             base + dt.timedelta(days=2, minutes=1), base + dt.timedelta(days=5)]
    ticks = spark.createDataFrame(
        [(i, 0, t, 1501, 2, iid, Decimal("1"), t) for i, (t, iid) in enumerate((t, iid) for t in times for iid in (10, 11))],
        "msg_id bigint, pos int, received_at timestamp_ntz, message_code int, exchange_segment int, "
        "exchange_instrument_id bigint, price decimal(12,2), exchange_time timestamp_ntz")
    kept = {(r.exchange_instrument_id, r.exchange_time)
            for r in SQ.subscribed_ticks(ticks, SQ.subscribed_spans(actions)).collect()}
    assert kept == {(10, base), (10, base + dt.timedelta(minutes=30)), (11, base + dt.timedelta(days=5))}


def test_master_snapshot_is_reused(spark, sf001):
    dumps = Tables(spark, sf001).master_dumps
    store = scratch()
    fresh = ML.master_snapshot_job(spark, dumps, store)
    stamp = os.path.getmtime(os.path.join(store, os.listdir(store)[0]))
    again = ML.master_snapshot_job(spark, dumps, store)
    assert os.path.getmtime(os.path.join(store, os.listdir(store)[0])) == stamp
    assert rows_of(fresh) == rows_of(again)
    assert ML.master_snapshot_job(spark, dumps, store, as_of="1999-01-01").count() == 0


def test_master_ingest_reuses_written_snapshots(spark, sf001):
    dumps = Tables(spark, sf001).master_dumps
    store = scratch()
    first = ML.master_ingest_job(spark, dumps, store)
    second = ML.master_ingest_job(spark, dumps, store)
    assert rows_of(first) == rows_of(second)
    report = {r.snapshot_date: (r.rows_read, r.rows_kept) for r in ML.load_report(spark, store).collect()}
    assert all(read >= kept > 0 for read, kept in report.values())


@pytest.mark.parametrize("late_first", [False, True])
def test_batches_by_receipt_lose_no_ticks(spark, sf001, late_first):
    """Message ids do not follow receipt, so each batch holds ids below the greatest of the other."""
    log = Tables(spark, sf001).quote_log
    cut = log.agg(F.expr("percentile_approx(unix_micros(cast(received_at as timestamp)), 0.5)")).first()[0]
    early = F.unix_micros(F.col("received_at").cast("timestamp")) <= cut
    batches = [log.filter(early), log.filter(~early)]
    store = scratch()
    for batch in [*(reversed(batches) if late_first else batches), batches[0]]:
        ticks = QL.quote_ingest_job(spark, batch, store)
    whole = Q.quote_parse(log)
    assert rows_of(ticks) == rows_of(whole)
    priced = "price is not null and exchange_time is not null"
    assert rows_of(TK.minute_candles(ticks.where(priced))) == rows_of(TK.minute_candles(whole.where(priced)))
    assert len(QL.committed_runs(spark, store)) == 2


def test_quote_ingest_resumes_after_last_msg_id(spark, sf001):
    log = Tables(spark, sf001).quote_log
    store = scratch()
    cut = log.agg(F.expr("percentile_approx(msg_id, 0.5)")).first()[0]
    QL.quote_ingest_job(spark, log.filter(F.col("msg_id") <= cut), store)
    resumed = QL.quote_ingest_job(spark, log, store)
    again = QL.quote_ingest_job(spark, log, store)
    assert rows_of(resumed) == rows_of(Q.quote_parse(log)) == rows_of(again)
    _, aside = Q.quote_ingest_frames(log)
    assert rows_of(QL.committed_quarantine(spark, store).select(*aside.columns)) == rows_of(aside)


def test_master_ingest_repeats_a_run_that_stopped_before_its_report(spark, sf001, monkeypatch):
    dumps = Tables(spark, sf001).master_dumps
    whole, stopped = scratch(), scratch()
    expected = rows_of(ML.master_ingest_job(spark, dumps, whole))
    write = ML.overwrite_partitions

    def stop(table, path, keys):
        if path.endswith("load_report"):
            raise RuntimeError("stopped")
        write(table, path, keys)

    monkeypatch.setattr(ML, "overwrite_partitions", stop)
    with pytest.raises(RuntimeError):
        ML.master_ingest_job(spark, dumps, stopped)
    monkeypatch.setattr(ML, "overwrite_partitions", write)
    assert rows_of(ML.master_ingest_job(spark, dumps, stopped)) == expected
    for table in ("quarantine", "load_report"):
        assert rows_of(spark.read.parquet(os.path.join(stopped, table))) == rows_of(spark.read.parquet(os.path.join(whole, table)))


@pytest.mark.parametrize("name", ["quote_ingest", "option_history_build", "tick_store_candles"])
def test_second_run_on_one_store_gives_the_same_rows(spark, sf0001, name):
    store = scratch()
    first = rows_of(getattr(catalog, name)(spark, sf0001, store))
    assert first and rows_of(getattr(catalog, name)(spark, sf0001, store)) == first


def test_minute_candles_gap_and_missing_minutes(spark):
    ticks = spark.sql("""select 2 exchange_segment, 7L exchange_instrument_id, m msg_id, 0 pos, cast(p as decimal(12,2)) price, t exchange_time
        from values (1L, 10, timestamp_ntz'2024-01-02 10:00:05'), (2L, 12, timestamp_ntz'2024-01-02 10:00:59.5'),
        (3L, 9, timestamp_ntz'2024-01-02 10:03:00'), (4L, 20, timestamp_ntz'2024-01-05 09:15:00') v(m, p, t)""")
    rows = TK.minute_candles(ticks).orderBy("window_start").collect()
    assert [(r.open, r.close, r.ticks, r.gap, r.missing_minutes) for r in rows] == [(10, 12, 2, None, None), (9, 9, 1, -3, 2), (20, 20, 1, 11, None)]
