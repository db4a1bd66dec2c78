"""Parsing of raw trade messages.

A message payload is valid when it is exactly one JSON object whose fields
``id``, ``trade`` and ``timestamp`` are JSON integers within BIGINT and
``country`` a JSON integer within INT. Key order, white space and extra
fields do not matter; quoted numbers, fractions, exponents, nulls, missing
fields, truncated or empty payloads are invalid.

The payload is parsed with a declared schema by Spark's JSON reader (no
inference, no Python). Wrapping it in ``[...]`` and requiring exactly one
element rejects trailing text and concatenated objects, which the reader
would otherwise ignore after the first object. A payload that closes the
list itself is caught by parsing it as a field of an object as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAYLOAD_FIELDS = ("id", "country", "trade", "timestamp")
PAYLOAD_SCHEMA = "array<struct<id:bigint,country:int,trade:bigint,timestamp:bigint>>"
FIELD_SCHEMA = "p struct<id:bigint,country:int,trade:bigint,timestamp:bigint>"
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "mode": "PERMISSIVE",
}


def parsed_payload(payload: str | Column) -> Column:
    """The payload parsed as a list (``listed``) and as a field (``field``)."""
    p = F.col(payload) if isinstance(payload, str) else payload
    listed = F.from_json(F.concat(F.lit("["), p, F.lit("]")), PAYLOAD_SCHEMA, JSON_OPTIONS)
    field = F.from_json(F.concat(F.lit('{"p":'), p, F.lit("}")), FIELD_SCHEMA, JSON_OPTIONS)["p"]
    return F.struct(listed.alias("listed"), field.alias("field"))


def parse_messages(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the parsed fields (``id, country, trade, ts_ms``), ``is_valid`` and
    ``reason`` (null for valid messages)."""
    # Exploding a single element keeps the parsers out of the filters and checks
    # below, each of which would otherwise parse the payload again.
    once = messages.withColumn("_once", F.explode(F.array(parsed_payload(payload))))
    listed = F.col("_once.listed")
    parsed = once.withColumn("_p", F.when(F.col("_once.field").isNotNull() | (F.size(listed) != 1), listed))
    one = F.when(F.size("_p") == 1, F.col("_p")[0])
    with_fields = parsed.withColumn("_o", one)
    reason = (
        F.when(F.trim(F.col(payload)) == "", F.lit("empty_payload"))
        .when(F.col("_p").isNull(), F.lit("malformed_json"))
        .when(F.size("_p") != 1, F.lit("not_one_object"))
        .when(F.col("_o").isNull(), F.lit("not_an_object"))
    )
    for field in PAYLOAD_FIELDS:
        reason = reason.when(F.col(f"_o.{field}").isNull(), F.lit(f"invalid_{field}"))
    return with_fields.select(
        *messages.columns,
        F.col("_o.id").alias("id"),
        F.col("_o.country").alias("country"),
        F.col("_o.trade").alias("trade"),
        F.col("_o.timestamp").alias("ts_ms"),
        reason.alias("reason"),
    ).withColumn("is_valid", F.col("reason").isNull())


def first_delivery(valid: DataFrame) -> DataFrame:
    """One message per id: the earliest ``received_at``, ties to the smaller
    ``msg_offset``. Aggregates map-side first, so redelivery storms of one id
    do not gather in one task."""
    picked = valid.groupBy("id").agg(
        F.min(F.struct("received_at", "msg_offset", "country", "trade", "ts_ms")).alias("_k")
    )
    return picked.select(
        "id", "_k.country", "_k.trade", "_k.ts_ms", "_k.received_at", "_k.msg_offset"
    )
