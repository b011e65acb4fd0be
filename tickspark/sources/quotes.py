"""Quote API responses: classify each logged response and decode its quotes.

A response body is a JSON envelope whose ``result.listQuotes`` is an array of
JSON *texts*, so a quote is decoded twice: envelope first, then each element.
Message code 1501 carries a last traded price, 1504 an index value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.sources.tables import spread

ENVELOPE_SCHEMA = (
    "type string, code string, description string, "
    "result struct<mdp: int, listQuotes: array<string>>, _corrupt string"
)
QUOTE_SCHEMA = (
    "MessageCode int, ExchangeSegment int, ExchangeInstrumentID bigint, "
    "LastTradedPrice string, IndexValue string, LastUpdateTime string, _corrupt string"
)
_CORRUPT = {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"}

TICK_COLUMNS = [
    "msg_id",
    "pos",
    "received_at",
    "message_code",
    "exchange_segment",
    "exchange_instrument_id",
    "price",
    "exchange_time",
]


def _with_envelope(responses: DataFrame) -> DataFrame:
    env = F.from_json("body", ENVELOPE_SCHEMA, _CORRUPT)
    # Whether a body is JSON is judged apart from whether it has the envelope's shape: wrapped
    # as a list, one valid value is exactly one element.
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    values = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), "array<string>", strict)
    return spread(responses).withColumn("_env", env).withColumn("_valid_json", F.coalesce(F.size(values) == 1, F.lit(False)))


def _classify(df: DataFrame) -> DataFrame:
    ctype = F.col("content_type")
    etype = F.col("_env.type")
    desc = F.col("_env.description")
    cls = (
        F.when(ctype.isNull() | ~ctype.startswith("application/json"), F.lit("wrong_content_type"))
        .when(~F.col("_valid_json"), F.lit("bad_json"))
        .when((etype == "error") & (desc == "Invalid Token"), F.lit("invalid_token"))
        .when((etype == "error") & (desc == "Bad Request"), F.lit("bad_request"))
        .when(etype == "error", F.lit("error"))
        .otherwise(F.lit("ok"))
    )
    return df.withColumn("class", cls).withColumn(
        "description", F.when(F.col("_valid_json"), desc)
    )


def response_classify(quote_log: DataFrame) -> DataFrame:
    """Each logged response once, classed as the client's request checks would.

    First rule that holds: ``wrong_content_type``, ``bad_json``, ``invalid_token``,
    ``bad_request``, ``error`` (any other error envelope), else ``ok``.
    """
    df = _classify(_with_envelope(quote_log))
    return df.select("msg_id", "http_status", "class", "description").distinct()


def _bears_ticks() -> F.Column:
    """Whether a response with its envelope is a source of ticks."""
    source = (F.col("http_status") == 200) & F.col("_valid_json") & (F.col("_env.type") == "success")
    return F.coalesce(source, F.lit(False))


def _quotes() -> F.Column:
    """The decoded quote texts of a tick-bearing envelope, null for any other.

    The tick-source test and the element decoding sit in one expression, for a generator or a
    stored column, so no filter is pushed below the JSON decoding and every text is parsed once.
    """
    texts = F.transform(F.col("_env.result.listQuotes"), lambda x: F.from_json(x, QUOTE_SCHEMA, _CORRUPT))
    return F.when(_bears_ticks(), texts)


def _ticks(exploded: DataFrame) -> DataFrame:
    """Typed ticks from (msg_id, received_at, pos, _q); quotes that failed to parse give none."""
    decoded = exploded.filter(F.col("_q").isNotNull() & F.col("_q._corrupt").isNull())
    code = F.col("_q.MessageCode")
    price_text = F.when(code == 1501, F.col("_q.LastTradedPrice")).when(code == 1504, F.col("_q.IndexValue"))
    return decoded.select(
        "msg_id",
        F.col("pos").cast("int").alias("pos"),
        "received_at",
        code.alias("message_code"),
        F.col("_q.ExchangeSegment").alias("exchange_segment"),
        F.col("_q.ExchangeInstrumentID").alias("exchange_instrument_id"),
        price_text.try_cast("decimal(12,2)").alias("price"),
        F.col("_q.LastUpdateTime").try_cast("timestamp_ntz").alias("exchange_time"),
    )


def stream_rows(quote_log: DataFrame) -> DataFrame:
    """Ticks of every response, row by row, as a stream needs them; copies of a response stay."""
    env = _with_envelope(quote_log)
    return _ticks(env.select("msg_id", "received_at", F.posexplode(_quotes()).alias("pos", "_q")))


def quote_parse(quote_log: DataFrame) -> DataFrame:
    """One typed tick per quote of every successful response (msg_id, pos).

    A response logged twice decodes to identical tick rows, so copies are
    removed after decoding: the shuffle carries narrow fixed-width ticks, not
    response bodies, and the distinct runs as a hash aggregate.
    """
    return stream_rows(quote_log).distinct()


def decoded_responses(quote_log: DataFrame) -> DataFrame:
    """Every response with its class and its decoded ``quotes``; only those without ticks keep their body.

    Stored, this is all that ticks and quarantine are made of, so that the log is read and decoded once.
    """
    env = _classify(_with_envelope(quote_log))
    return env.select(
        "msg_id", "received_at", "http_status", "content_type", "class", "description", _bears_ticks().alias("bears_ticks"),
        F.when(~_bears_ticks(), F.col("body")).alias("body"), _quotes().alias("quotes"),
    )


def split_responses(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ticks of :func:`decoded_responses`, and the responses without ticks with their class; copies count once."""
    quotes = decoded.select("msg_id", "received_at", F.posexplode("quotes").alias("pos", "_q"))
    aside = decoded.filter(~F.col("bears_ticks")).drop("bears_ticks", "quotes")
    columns = ["msg_id", "received_at", "http_status", "content_type", "class", "description", "body"]
    return _ticks(quotes).distinct(), aside.select(*columns).distinct()


def quote_ingest_frames(quote_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ticks of tick-bearing responses, and the other responses with their class."""
    return split_responses(decoded_responses(quote_log))


def priced_ticks(quote_log: DataFrame) -> DataFrame:
    """Decoded ticks that carry a price."""
    return quote_parse(quote_log).filter(F.col("price").isNotNull())


def index_ticks(quote_log: DataFrame) -> DataFrame:
    """Index readings (message code 1504) with a value."""
    return priced_ticks(quote_log).filter(F.col("message_code") == 1504)


# DuckDB statements of what these queries return, over views named after the tables.
RESPONSE_CLASSIFY_SQL = """
SELECT DISTINCT msg_id, http_status,
  CASE WHEN content_type IS NULL OR NOT starts_with(content_type, 'application/json') THEN 'wrong_content_type'
       WHEN body IS NULL OR NOT coalesce(json_valid(body), false) THEN 'bad_json'
       WHEN json_extract_string(body, '$.type') = 'error'
            AND json_extract_string(body, '$.description') = 'Invalid Token' THEN 'invalid_token'
       WHEN json_extract_string(body, '$.type') = 'error'
            AND json_extract_string(body, '$.description') = 'Bad Request' THEN 'bad_request'
       WHEN json_extract_string(body, '$.type') = 'error' THEN 'error'
       ELSE 'ok' END AS class,
  CASE WHEN coalesce(json_valid(body), false) THEN json_extract_string(body, '$.description') END AS description
FROM quote_log
"""

QUOTE_PARSE_SQL = """
WITH env AS (
  SELECT DISTINCT msg_id, received_at, body FROM quote_log
  WHERE http_status = 200 AND coalesce(json_valid(body), false) AND json_extract_string(body, '$.type') = 'success'),
elements AS (
  SELECT msg_id, received_at, pos,
         json_extract_string(body, '$.result.listQuotes[' || pos || ']') AS q
  FROM env, range(0, CAST(coalesce(json_array_length(body, '$.result.listQuotes'), 0) AS BIGINT)) r(pos))
SELECT msg_id, CAST(pos AS INTEGER) AS pos, received_at,
       CAST(json_extract(q, '$.MessageCode') AS INTEGER) AS message_code,
       CAST(json_extract(q, '$.ExchangeSegment') AS INTEGER) AS exchange_segment,
       CAST(json_extract(q, '$.ExchangeInstrumentID') AS BIGINT) AS exchange_instrument_id,
       TRY_CAST(CASE CAST(json_extract(q, '$.MessageCode') AS INTEGER)
                  WHEN 1501 THEN json_extract_string(q, '$.LastTradedPrice')
                  WHEN 1504 THEN json_extract_string(q, '$.IndexValue') END AS DECIMAL(12,2)) AS price,
       TRY_CAST(json_extract_string(q, '$.LastUpdateTime') AS TIMESTAMP) AS exchange_time
FROM elements
WHERE coalesce(json_valid(q), false)
"""
