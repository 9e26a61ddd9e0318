"""Encode log records as topic messages and decode them back.

A message's key is the record's line id as UTF-8 text and its value a JSON
object with the string fields ``LineId, DateTime, Level, Component,
Content``. Decoding never raises: broken or incomplete JSON gives NULL
fields, and ``quarantine_messages`` says why a message is unusable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions.times import iso_utc_text, parse_iso_time
from loglens.operators.once import evaluate_once

# The JSON field names of a log record on the wire, in their usual order.
WIRE_FIELDS = ["LineId", "DateTime", "Level", "Component", "Content"]
# Our column for each wire field.
DECODED_FIELDS = ["line_id", "date_time", "level", "component", "content"]

_CORRUPT = "_corrupt_record"
RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in WIRE_FIELDS])
_PARSE_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [T.StructField(_CORRUPT, T.StringType())])


def encode_messages(numbered: DataFrame) -> DataFrame:
    """``line_id, key, value`` text for numbered records (``line_id, ts, level, component, content``).

    ``DateTime`` is the UTC time as ``yyyy-MM-ddTHH:mm:ss``; nothing is
    appended to the content.
    """
    key = F.col("line_id").cast("string")
    record = F.struct(
        key.alias("LineId"),
        iso_utc_text(F.col("ts")).alias("DateTime"),
        F.col("level").alias("Level"),
        F.col("component").alias("Component"),
        F.col("content").alias("Content"),
    )
    return numbered.select("line_id", key.alias("key"), F.to_json(record).alias("value"))


def as_binary_messages(encoded: DataFrame) -> DataFrame:
    """The UTF-8 bytes of text ``key`` and ``value``: the payload a producer sends."""
    return encoded.select(
        F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value")
    )


def message_text(messages: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Key and value as UTF-8 text, unchanged otherwise; a NULL key stays NULL."""
    return messages.select(
        *keep,
        F.col("key").cast("string").alias("key_text"),
        F.col("value").cast("string").alias("value_text"),
    )


def _with_json_flag(messages: DataFrame) -> DataFrame:
    parsed = F.from_json(
        F.col("value").cast("string"), _PARSE_SCHEMA, {"columnNameOfCorruptRecord": _CORRUPT}
    )
    d = messages.withColumn("_rec", parsed)
    # The parser stops after the first object; as the only element of a list, nothing may follow it.
    alone = F.json_array_length(F.concat(F.lit("["), F.col("value").cast("string"), F.lit("]"))) == 1
    return d.withColumn(
        "_json_ok", F.col("_rec").isNotNull() & F.col(f"_rec.{_CORRUPT}").isNull() & F.coalesce(alone, F.lit(False))
    )


def _decoded_columns() -> list:
    cols = [
        F.when(F.col("_json_ok"), F.col(f"_rec.{wire}")).alias(ours)
        for wire, ours in zip(WIRE_FIELDS, DECODED_FIELDS)
    ]
    return cols


def decode_messages(messages: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Flat log-record columns of every message, plus ``ts`` parsed from ``date_time``.

    Fields are NULL when absent; all five are NULL when the value is not a
    complete JSON object. ``ts`` is the UTC instant of ``date_time`` (an
    explicit zone is applied), or NULL.

    The decoded row is expanded by a generator, which a later filter (say,
    on ``content``) cannot be pushed below, so each value is parsed as JSON
    once rather than again inside the filter.
    """
    d = _with_json_flag(messages).select(*keep, *_decoded_columns())
    return evaluate_once(d.withColumn("ts", parse_iso_time(F.col("date_time"))))


def quarantine_reason(messages: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Every message with its ``reason`` (NULL for a good message)."""
    d = _with_json_flag(messages).select(*keep, "_json_ok", *_decoded_columns())
    d = evaluate_once(d.withColumn("ts", parse_iso_time(F.col("date_time"))))
    missing = F.lit(False)
    for c in DECODED_FIELDS:
        missing = missing | F.col(c).isNull()
    reason = (
        F.when(~F.col("_json_ok"), F.lit("bad_json"))
        .when(missing, F.lit("missing_field"))
        .when(F.col("ts").isNull(), F.lit("bad_time"))
    )
    return d.withColumn("reason", reason).drop("_json_ok")


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Messages that do not decode into a complete, dated record, with the reason.

    ``bad_json`` (not a complete JSON object), then ``missing_field`` (any
    field NULL), then ``bad_time`` (no valid time).
    """
    keep = ["partition", "offset", "key", "value"]
    bad = quarantine_reason(messages, keep).where(F.col("reason").isNotNull())
    return bad.select(
        "partition",
        "offset",
        F.col("key").cast("string").alias("key_text"),
        F.col("value").cast("string").alias("value_text"),
        "reason",
    )


def good_messages(messages: DataFrame) -> DataFrame:
    """The messages that ``quarantine_messages`` does not set aside, unchanged."""
    cols = messages.columns
    flagged = quarantine_reason(messages, cols)
    return flagged.where(F.col("reason").isNull()).select(*cols)
