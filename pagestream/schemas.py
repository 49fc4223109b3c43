"""Schemas of the raw inputs and of the typed tables the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

# A topic message as a Kafka consumer sees it.
FEED_MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)

# A topic message that an earlier decoder set aside.
QUARANTINED_MESSAGE = T.StructType(
    [
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.LongType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# One line of captured server-sent-event text.
CAPTURE_LINE = T.StructType(
    [
        T.StructField("capture_id", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

# The flat recent-events buffer; every field is text, as in its CSV form.
BUFFER_ROW = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in ("time", "domain", "page_title", "user_name", "user_id", "is_bot", "interval")
    ]
)

# Export of the earlier keyed store of (user, creation time, URI).
LEGACY_USER_DATE = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("uri", T.StringType()),
        T.StructField("dt", T.TimestampType()),
    ]
)

# Ad-hoc lookups sent by clients.
LOOKUP_REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# The fields of a decoded page creation, in output order.
EVENT_FIELDS = [
    "dt",
    "domain",
    "page_id",
    "page_title",
    "uri",
    "user_name",
    "user_id",
    "is_bot",
    "hour_start",
]

# Accepted topic events: where the message sits, then the event fields.
FEED_EVENT_COLUMNS = ["partition", "offset"] + EVENT_FIELDS

# The stored event table adds the arrival time (needed for last-write-wins
# and arrival-based report cut-offs) and its date partition column.
PAGE_CREATES_COLUMNS = FEED_EVENT_COLUMNS + ["arrived", "event_date"]
