"""How well the quote feed worked each day: failures, delays and silences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickspark.sources.quotes import decoded_responses

SESSION = ("09:15:00", "15:30:00")


def response_delays(quote_log: DataFrame) -> DataFrame:
    """(msg_id, received_at, ok, delays) for each response once; delays are its ticks', in microseconds."""
    times = F.transform(
        F.filter("quotes", lambda q: q.isNotNull() & q["_corrupt"].isNull()), lambda q: q["LastUpdateTime"].try_cast("timestamp_ntz")
    )

    def micros(t: F.Column) -> F.Column:
        return F.timestamp_diff("MICROSECOND", F.lit("2000-01-01").cast("timestamp_ntz"), t)

    delays = F.transform(F.filter(times, lambda t: t.isNotNull()), lambda t: micros(F.col("received_at")) - micros(t))
    narrow = decoded_responses(quote_log).select("msg_id", "received_at", (F.col("class") == "ok").alias("ok"), delays.alias("delays"))
    return narrow.dropDuplicates(["msg_id"])


def longest_silence(times: DataFrame) -> DataFrame:
    """(date, silence_start, silence_us): the longest span of each day's session without one of ``received_at``.

    The session's ends bound spans too; of equal spans the earliest counts. Times are first compared
    within their second, so that a day's window holds at most one row a second.
    """
    start, end = (F.to_timestamp_ntz(F.concat(F.col("date").cast("string"), F.lit(f" {t}"))) for t in SESSION)
    days = times.select(F.to_date("received_at").alias("date")).distinct()
    inside = times.filter("ok").select(F.to_date("received_at").alias("date"), F.col("received_at").alias("at")).filter(
        (F.col("at") >= start) & (F.col("at") <= end))
    marks = inside.unionByName(days.select("date", F.explode(F.array(start, end)).alias("at"))).withColumn("second", F.date_trunc("second", F.col("at").cast("timestamp_ntz")).cast("timestamp_ntz"))

    def gap(since: str, until: str) -> F.Column:
        return F.struct(F.timestamp_diff("MICROSECOND", F.col(since), F.col(until)).alias("us"), F.col(since).alias("since"))

    # The longest, and of those the earliest.
    def best(column: F.Column) -> F.Column:
        return F.max_by(column, F.struct(column["us"], -F.timestamp_diff("MICROSECOND", F.lit("2000-01-01").cast("timestamp_ntz"), column["since"])))

    within = marks.withColumn("_last", F.lag("at").over(Window.partitionBy("date", "second").orderBy("at")))
    seconds = within.withColumn("_gap", F.when(F.col("_last").isNotNull(), gap("_last", "at"))).groupBy("date", "second").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), best(F.col("_gap")).alias("_gap"))
    before = Window.partitionBy("date").orderBy("second")
    between = seconds.withColumn("_before", F.lag("last").over(before)).withColumn("_between", F.when(F.col("_before").isNotNull(), gap("_before", "first")))
    spans = between.select("date", F.explode(F.array("_gap", "_between")).alias("_g")).filter("_g is not null")
    return spans.groupBy("date").agg(best(F.col("_g")).alias("_g")).select(
        "date", F.col("_g.since").alias("silence_start"), F.col("_g.us").alias("silence_us"))


def quote_feed_health(responses: DataFrame) -> DataFrame:
    """One row per date of receipt from :func:`response_delays`: counts, median and 99th percentile delay, longest silence.

    Percentiles are delays that occurred, off by at most a thousandth of the ticks.
    """
    day = responses.withColumn("date", F.to_date("received_at"))
    counts = day.groupBy("date").agg(F.count(F.lit(1)).alias("responses"), F.count_if(~F.col("ok")).alias("failed"))
    delays = day.select("date", F.explode("delays").alias("_d")).groupBy("date").agg(
        F.count(F.lit(1)).alias("ticks"), F.percentile_approx("_d", [0.5, 0.99], 1000).alias("_p"))

    def seconds(micros: F.Column) -> F.Column:
        return (micros.cast("decimal(18,0)") / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")

    return counts.join(delays, "date", "left").join(longest_silence(responses), "date").select(
        "date", "responses", "failed", F.coalesce("ticks", F.lit(0)).cast("bigint").alias("ticks"),
        seconds(F.get("_p", F.lit(0))).alias("delay_p50"), seconds(F.get("_p", F.lit(1))).alias("delay_p99"),
        "silence_start", seconds(F.col("silence_us")).alias("silence_seconds"),
    )
