"""Jobs that decode the raw inputs: topic messages, captures and the buffer.

Each job takes ``(spark, data_dir)``: the folder holding the input tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestream import schemas, session
from pagestream.operators import events as ev
from pagestream.sources import tables


def feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted topic events with arrival time (the rows most jobs read)."""
    session.prepare(spark)
    return ev.feed_events(tables.feed_messages(spark, data_dir))


def stored_feed_events(
    spark: SparkSession, data_dir: str, name: str, columns: list[str], since: Column | None = None, until: Column | None = None
) -> DataFrame:
    """Decode the topic once into a ``page_creates`` table under the work root.

    Jobs that read the events in several branches use this table instead of
    decoding the JSON once per branch; it also cuts the lineage, so a lost
    executor recomputes from the table, not from the raw messages.  The
    table is partitioned by event date, which time-range filters prune.  It
    holds only ``columns`` and the events with ``since <= dt < until``.
    """
    path = os.path.join(session.new_work_dir(spark, name), "page_creates")
    events = feed_events(spark, data_dir)
    if since is not None:
        events = events.filter(F.col("dt") >= since)
    if until is not None:
        events = events.filter(F.col("dt") < until)
    events.select(*columns, F.to_date("dt").alias("event_date")).write.partitionBy("event_date").parquet(path)
    return spark.read.parquet(path)


def decode_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed flat row per accepted topic message; redeliveries kept."""
    return feed_events(spark, data_dir).select(*schemas.FEED_EVENT_COLUMNS)


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages that decoding refuses, raw bytes unchanged."""
    session.prepare(spark)
    decoded = ev.decode_messages(tables.feed_messages(spark, data_dir))
    return ev.rejected(decoded).select("partition", "offset", "value")


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected topic messages per reason: not_text, not_json or bad_field."""
    session.prepare(spark)
    return ev.reject_reason_counts(ev.decode_messages(tables.feed_messages(spark, data_dir)))


def extract_sse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payload text of every captured ``data:`` line (space or tab after the colon)."""
    session.prepare(spark)
    return ev.sse_payloads(tables.feed_captures(spark, data_dir))


def decode_capture_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured payloads decoded with the topic's rules, keyed by capture and line."""
    session.prepare(spark)
    return ev.capture_events(tables.feed_captures(spark, data_dir))


def capture_line_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured lines per capture and kind (data, blank, comment, event, id, other)."""
    session.prepare(spark)
    return ev.capture_line_summary(tables.feed_captures(spark, data_dir))


def load_buffer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows of the all-text buffer as typed events; repeats are kept."""
    session.prepare(spark)
    return ev.buffer_events(tables.buffer_rows(spark, data_dir))


def buffer_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer rows that fail validation, all seven text columns unchanged."""
    session.prepare(spark)
    return ev.buffer_rejects(tables.buffer_rows(spark, data_dir))


def restore_buffer_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the buffer as CSV, as before a restart, and load the valid rows back."""
    session.prepare(spark)
    path = os.path.join(session.new_work_dir(spark, "restore_buffer_from_csv"), "buffer")
    tables.write_buffer_csv(tables.buffer_rows(spark, data_dir), path)
    return ev.buffer_events(tables.buffer_csv(spark, path))


def union_event_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of the topic, the captures and the buffer, tagged with their source."""
    session.prepare(spark)
    return ev.union_sources(
        ev.feed_events(tables.feed_messages(spark, data_dir)),
        ev.capture_events(tables.feed_captures(spark, data_dir)),
        ev.buffer_events(tables.buffer_rows(spark, data_dir)),
    )
