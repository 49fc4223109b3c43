"""Turn raw feed inputs into typed page-creation events, and quarantine the rest.

Every function here is a narrow, shuffle-free projection: decoding runs inside
the scan's tasks, so it scales with the number of input splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagestream import schemas
from pagestream.functions import json_event, times

_DATA_LINE = r"^data:[ \t]"
_BLANK_LINE = r"^[ \t]*\z"


def _decode_text(df: DataFrame, text: Column, is_text: Column, keep: list[str]) -> DataFrame:
    """Decode JSON event text; adds the event fields and ``reason``.

    The parsed document comes out of a one-element ``explode``: a filter on
    the decoded fields can then not be pushed below the parse and inline the
    parser once per field reference, so each message is parsed exactly once.
    The typed fields come out of a second one, so that the reject reason reads
    them instead of working each of them out again.
    """
    staged = df.select(*keep, is_text.alias("_is_text"), text.alias("_text")).select(
        "*",
        F.explode(
            F.array(F.when(F.col("_is_text"), json_event.parse_event(F.col("_text"))))
        ).alias("_parsed"),
    )
    typed = [value.alias(name) for name, value in json_event.event_fields(F.col("_parsed")).items()]
    staged = staged.select("*", F.explode(F.array(F.struct(*typed))).alias("_fields"))
    fields = {name: F.col("_fields")[name] for name in json_event.REQUIRED_FIELDS}
    reason = json_event.reject_reason(F.col("_is_text"), F.col("_parsed"), F.col("_text"), fields)
    decoded = staged.select(*keep, *[value.alias(name) for name, value in fields.items()], reason.alias("reason"))
    return decoded.withColumn("hour_start", times.hour_start(F.col("dt")))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Every topic message with its decoded fields and a reject ``reason``.

    ``reason`` is null for accepted messages, otherwise ``not_text`` (null or
    invalid UTF-8), ``not_json`` (not one JSON object) or ``bad_field`` (a
    required field missing, null or of the wrong type or form).
    """
    text = F.col("value").cast("string")
    decoded = _decode_text(
        messages.withColumnRenamed("timestamp", "arrived"),
        text,
        F.is_valid_utf8(text),
        ["partition", "offset", "arrived", "value"],
    )
    return decoded


def accepted(decoded: DataFrame) -> DataFrame:
    """Accepted events: position, event fields and arrival time."""
    return decoded.filter(F.col("reason").isNull()).select(
        *schemas.FEED_EVENT_COLUMNS, "arrived"
    )


def feed_events(messages: DataFrame) -> DataFrame:
    """Typed events of all accepted topic messages (redeliveries kept)."""
    return accepted(decode_messages(messages))


def rejected(decoded: DataFrame) -> DataFrame:
    """Messages that decoding refuses, raw bytes unchanged, with the reason."""
    return decoded.filter(F.col("reason").isNotNull()).select(
        "partition", "offset", "value", "reason"
    )


def reject_reason_counts(decoded: DataFrame) -> DataFrame:
    return rejected(decoded).groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))


# ----------------------------------------------------------------------------
# Captured server-sent-event text
# ----------------------------------------------------------------------------


def is_data_line(value: Column) -> Column:
    return value.rlike(_DATA_LINE)


def sse_payloads(lines: DataFrame) -> DataFrame:
    """Payload text of every ``data:`` line (a space or tab must follow)."""
    return lines.filter(is_data_line(F.col("value"))).select(
        "capture_id",
        "line_no",
        F.btrim(F.substring(F.col("value"), 6, 1 << 30), F.lit(" \t")).alias("payload"),
    )


def decode_payloads(payloads: DataFrame) -> DataFrame:
    """Payload text decoded like topic messages; ``reason`` as there."""
    text = F.col("payload")
    return _decode_text(payloads, text, F.is_valid_utf8(text), ["capture_id", "line_no", "payload"])


def capture_events(lines: DataFrame) -> DataFrame:
    """Accepted events of captured feed text, keyed by capture and line."""
    decoded = decode_payloads(sse_payloads(lines))
    return decoded.filter(F.col("reason").isNull()).select(
        "capture_id", "line_no", *schemas.EVENT_FIELDS
    )


def line_kind(value: Column) -> Column:
    """Kind of one captured line; the first rule that applies wins."""
    return (
        F.when(is_data_line(value), F.lit("data"))
        .when(value.rlike(_BLANK_LINE), F.lit("blank"))
        .when(value.startswith(":"), F.lit("comment"))
        .when(value.startswith("event:"), F.lit("event"))
        .when(value.startswith("id:"), F.lit("id"))
        .otherwise(F.lit("other"))
    )


def capture_line_summary(lines: DataFrame) -> DataFrame:
    return lines.groupBy("capture_id", line_kind(F.col("value")).alias("kind")).agg(
        F.count(F.lit(1)).alias("lines")
    )


# ----------------------------------------------------------------------------
# The all-text flat buffer
# ----------------------------------------------------------------------------


def _typed_buffer(rows: DataFrame) -> DataFrame:
    user_id_ok = F.col("user_id").rlike(r"^[0-9]+\z")
    typed = rows.select(
        "*",
        times.parse_buffer_time(F.col("time")).alias("_dt"),
        F.when(user_id_ok, F.col("user_id").try_cast("bigint")).alias("_user_id"),
        F.when(F.col("is_bot") == "True", F.lit(True))
        .when(F.col("is_bot") == "False", F.lit(False))
        .alias("_is_bot"),
    )
    valid = (
        F.col("_dt").isNotNull()
        & F.col("domain").isNotNull()
        & F.col("page_title").isNotNull()
        & F.col("user_name").isNotNull()
        & F.col("_user_id").isNotNull()
        & F.col("_is_bot").isNotNull()
    )
    return typed.withColumn("_valid", valid)


def buffer_events(rows: DataFrame) -> DataFrame:
    """Valid buffer rows as typed events; repeated rows are kept (a bag)."""
    typed = _typed_buffer(rows).filter(F.col("_valid"))
    return typed.select(
        F.col("_dt").alias("dt"),
        "domain",
        "page_title",
        "user_name",
        F.col("_user_id").alias("user_id"),
        F.col("_is_bot").alias("is_bot"),
        times.hour_start(F.col("_dt")).alias("hour_start"),
    )


def buffer_rejects(rows: DataFrame) -> DataFrame:
    """Buffer rows that fail validation, all seven text columns unchanged."""
    typed = _typed_buffer(rows).filter(~F.col("_valid"))
    return typed.select(*[f.name for f in schemas.BUFFER_ROW.fields])


def union_sources(topic: DataFrame, captures: DataFrame, buffer: DataFrame) -> DataFrame:
    """Union all of the three event sources, tagged, without deduplication."""
    fields = schemas.EVENT_FIELDS
    return (
        topic.select(F.lit("topic").alias("source"), *fields)
        .unionByName(captures.select(F.lit("capture").alias("source"), *fields))
        .unionByName(
            buffer.select(
                F.lit("buffer").alias("source"),
                "dt",
                "domain",
                F.lit(None).cast("bigint").alias("page_id"),
                "page_title",
                F.lit(None).cast("string").alias("uri"),
                "user_name",
                "user_id",
                "is_bot",
                "hour_start",
            )
        )
    )
