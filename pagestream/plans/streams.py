"""Streaming jobs run to completion over the landed topic and capture files.

Each job starts a checkpointed query with ``availableNow``: it consumes all
input present, writes its tables under a fresh folder of the shared work
root (``spark.checkpoint.dir``) and stops.  Run again on the same folder
with more input, it resumes from the checkpoint.  The ``run_*`` functions
take explicit folders and sources for production use; the ``(spark,
data_dir)`` jobs read the files of ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestream import schemas, session
from pagestream.operators import corrections
from pagestream.operators import events as ev
from pagestream.plans import reports
from pagestream.sources import tables
from pagestream.sources import streams as sources
from pagestream.streaming import captures, erasure, event_time, ingest, publish, redeliveries, repair, report_buffer, windows
from pagestream.streaming.batches import child


def _run(spark: SparkSession, stream: DataFrame, handler, root: str, **trigger) -> None:
    query = ingest.start_batches(stream, handler, child(root, "checkpoint"), **trigger)
    ingest.run_until_caught_up(query)


def run_ingest(spark: SparkSession, stream: DataFrame, root: str, **trigger) -> DataFrame:
    """Ingest a topic stream into ``root``/page_creates and ``root``/quarantine."""
    _run(spark, stream, ingest.IngestBatch(root), root, **trigger)
    return ingest.page_creates(spark, root)


def run_fan_out(spark: SparkSession, stream: DataFrame, root: str, **trigger) -> DataFrame:
    """Upsert a topic stream into the four keyed tables under ``root``; returns their sizes."""
    _run(spark, stream, ingest.FanOutBatch(root), root, **trigger)
    return ingest.keyed_table_sizes(spark, root)


def run_ingest_and_fan_out(spark: SparkSession, stream: DataFrame, root: str, keyed_root: str, **trigger) -> DataFrame:
    """Ingest a topic stream into ``root`` and upsert it into the keyed tables under ``keyed_root``, read once for both."""
    _run(spark, stream, ingest.IngestAndFanOutBatch(root, keyed_root), root, **trigger)
    return ingest.page_creates(spark, root)


def run_windows(
    spark: SparkSession, stream: DataFrame, handler: windows.ClosingWindows, root: str, ended: bool = False, **trigger
) -> None:
    """Run one arrival-closed window report over a topic stream into ``root``.

    ``ended`` says that the topic gets no more messages, which closes all
    windows up to the latest arrival; a live job leaves it off.
    """
    _run(spark, stream, handler, root, **trigger)
    if ended:
        handler.end(spark)


def run_hourly_refresh(
    spark: SparkSession,
    stream: DataFrame,
    root: str,
    partitions: tuple[int, ...] | None = None,
    ended: bool = False,
    **trigger,
) -> DataFrame:
    """Write report snapshots at each hour change of a topic stream; returns them."""
    handler = windows.HourlyRefresh(root, partitions)
    _run(spark, stream, handler, root, **trigger)
    if ended:
        handler.end(spark)
    return windows.snapshots(spark, root)


def run_report_buffer(
    spark: SparkSession, stream: DataFrame, root: str, partitions: tuple[int, ...] | None = None, ended: bool = False, **trigger
) -> DataFrame:
    """Keep the recent events of a topic stream, without writing reports; returns the ledger of the buffer."""
    handler = windows.HourlyRefresh(root, partitions, with_reports=False)
    _run(spark, stream, handler, root, **trigger)
    if ended:
        handler.end(spark)
    return report_buffer.ledger(spark, root)


def run_ingest_once(
    spark: SparkSession, stream: DataFrame, root: str, partitions: tuple[int, ...] | None = None, ended: bool = False, **trigger
) -> DataFrame:
    """Ingest a topic stream without its redeliveries into ``root``/page_creates; returns the table."""
    handler = redeliveries.IngestOnceBatch(root, partitions)
    _run(spark, stream, handler, root, **trigger)
    if ended:
        handler.end(spark)
    return ingest.page_creates(spark, root)


def run_captured_events(spark: SparkSession, lines: DataFrame, root: str, **trigger) -> DataFrame:
    """Store the whole events of a stream of capture lines; returns all stored so far."""
    _run(spark, lines, captures.CapturedEventsBatch(root), root, **trigger)
    return captures.captured_events(spark, root)


def run_unpublished_alerts(
    spark: SparkSession,
    messages: DataFrame,
    lines: DataFrame,
    root: str,
    partitions: tuple[int, ...] | None = None,
    ended: bool = False,
    **trigger,
) -> DataFrame:
    """Watch a topic stream and a stream of capture lines; returns the events that the topic lacked in time."""
    handler = captures.UnpublishedBatch(root, partitions)
    _run(spark, captures.both_streams(messages, lines), handler, root, **trigger)
    if ended:
        handler.end(spark)
    return captures.unpublished_events(spark, root)


#: Users that the standard erasure names.
ERASED_USERS = ("ArchiveSyncBot", "192.0.2.44")
#: Landed files that one micro-batch reads at most.
FILES_PER_BATCH = 64


def _feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return sources.feed_file_stream(spark, tables.table_path(data_dir, "feed_messages"), FILES_PER_BATCH)


def topic_partitions(spark: SparkSession, data_dir: str) -> tuple[int, ...]:
    """The partitions of the landed topic."""
    return tuple(r[0] for r in tables.feed_messages(spark, data_dir).select("partition").distinct().collect())


def ingest_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into page_creates and the quarantine; returns page_creates."""
    root = session.new_work_dir(spark, "ingest_feed_stream")
    stored = run_ingest(spark, _feed_stream(spark, data_dir), root)
    return stored.select(*schemas.FEED_EVENT_COLUMNS, "event_date")


def ingest_without_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into page_creates, each event once; returns page_creates."""
    root = session.new_work_dir(spark, "ingest_without_redeliveries")
    stored = run_ingest_once(spark, _feed_stream(spark, data_dir), root, topic_partitions(spark, data_dir), ended=True)
    return stored.select(*schemas.FEED_EVENT_COLUMNS, "event_date")


def fan_out_keyed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the four keyed tables; returns each table's size."""
    root = session.new_work_dir(spark, "fan_out_keyed_tables")
    return run_fan_out(spark, _feed_stream(spark, data_dir), root)


def compact_keyed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the four keyed tables and merge their deltas into one base each."""
    root = session.new_work_dir(spark, "compact_keyed_tables")
    _run(spark, _feed_stream(spark, data_dir), ingest.FanOutBatch(root), root)
    out = None
    for name in ingest.KEYED_TABLES:
        base = ingest.compact_keyed_table(spark, root, name).withColumn("table_name", F.lit(name))
        out = base if out is None else out.unionByName(base, allowMissingColumns=True)
    return out.select("table_name", "domain", "user_id", "page_id", "dt", "uri", "user_name")


def erase_users(spark: SparkSession, data_dir: str, names: tuple[str, ...] = ERASED_USERS) -> DataFrame:
    """Store the topic's events, lookup tables and reports, then erase some users from all of them.

    Returns the rows removed from and left in each table.
    """
    events_root, keyed_root, reports_root = (session.new_work_dir(spark, f"erase_users_{part}") for part in ("events", "lookups", "reports"))
    stored = run_ingest_and_fan_out(spark, _feed_stream(spark, data_dir), events_root, keyed_root)
    reports.refresh_changed_reports(spark, stored, reports_root, reports.FIRST_REFRESH, reports.LAST_REFRESH)
    removed = erasure.erase_users(spark, names, events_root, keyed_root)
    stored = ingest.page_creates(spark, events_root)
    reports.refresh_changed_reports(spark, stored, reports_root, reports.FIRST_REFRESH, reports.LAST_REFRESH)
    return removed


def backfill_from_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, then add the captured events it lacks; returns those."""
    root = session.new_work_dir(spark, "backfill_from_captures")
    run_ingest(spark, _feed_stream(spark, data_dir), root)
    captured = ev.capture_events(tables.feed_captures(spark, data_dir))
    return repair.backfill_captures(spark, captured, root)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, then move quarantined messages that decode now into page_creates."""
    root = session.new_work_dir(spark, "quarantine_replay")
    run_ingest(spark, _feed_stream(spark, data_dir), root)
    moved = repair.replay_quarantine(spark, tables.quarantined_messages(spark, data_dir), root)
    return moved.select(*schemas.FEED_EVENT_COLUMNS, "event_date")


def published_report_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures that late events changed since the stream published its reports."""
    published = stream_hourly_refresh(spark, data_dir)
    return corrections.corrected_figures(published, reports.hourly_report_refresh(spark, data_dir))


def stream_hourly_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creations per domain per event hour, emitted once when the hour closes."""
    root = session.new_work_dir(spark, "stream_hourly_domain_counts")
    handler = windows.hourly_domain_counts(root, partitions=topic_partitions(spark, data_dir))
    run_windows(spark, _feed_stream(spark, data_dir), handler, root, ended=True)
    out = windows.window_output(
        spark, root, "window_start TIMESTAMP, domain STRING, amount BIGINT, window_end TIMESTAMP, batch_id BIGINT"
    )
    return out.selectExpr("window_start AS time_start", "window_end AS time_end", "domain", "amount")


def stream_sliding_bot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bot creations per domain in six-hour windows sliding by one hour."""
    root = session.new_work_dir(spark, "stream_sliding_bot_counts")
    handler = windows.sliding_bot_counts(root, partitions=topic_partitions(spark, data_dir))
    run_windows(spark, _feed_stream(spark, data_dir), handler, root, ended=True)
    out = windows.window_output(
        spark,
        root,
        "window_start TIMESTAMP, domain STRING, created_by_bots BIGINT, window_end TIMESTAMP, batch_id BIGINT",
    )
    return out.select("window_start", "window_end", "domain", "created_by_bots")


def stream_top_users_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most active user names of every closed six-hour window."""
    root = session.new_work_dir(spark, "stream_top_users_by_window")
    handler = windows.top_users_by_window(root, partitions=topic_partitions(spark, data_dir))
    run_windows(spark, _feed_stream(spark, data_dir), handler, root, ended=True)
    return windows.window_output(
        spark,
        root,
        "window_start TIMESTAMP, window_end TIMESTAMP, user_name STRING, user_id BIGINT, amount BIGINT, batch_id BIGINT",
    )


def stream_hourly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report snapshots written at each hour change from the events arrived by then."""
    root = session.new_work_dir(spark, "stream_hourly_refresh")
    stored = run_hourly_refresh(spark, _feed_stream(spark, data_dir), root, topic_partitions(spark, data_dir), ended=True)
    return stored.select("as_of", "rid", "response")


def evict_report_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many events the reports' buffer held and dropped at each hour of the stream."""
    root = session.new_work_dir(spark, "evict_report_buffer")
    return run_report_buffer(spark, _feed_stream(spark, data_dir), root, topic_partitions(spark, data_dir), ended=True)


def run_capture_publish(spark: SparkSession, lines: DataFrame, topic, root: str, **trigger) -> None:
    """Publish a stream of capture lines to ``topic`` (a file or Kafka topic)."""
    _run(spark, lines, publish.PublishBatch(topic, root), root, **trigger)


def capture_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish captured events to a file-backed topic; returns what was published."""
    session.prepare(spark)
    root = session.new_work_dir(spark, "capture_to_topic")
    lines = sources.capture_file_stream(spark, tables.table_path(data_dir, "feed_captures"))
    topic = publish.FileTopic(child(root, "topic"))
    run_capture_publish(spark, lines, topic, root)
    published = spark.read.schema("capture_id STRING, line_no BIGINT, value STRING").parquet(topic.path)
    return published.select("capture_id", "line_no", "value")


def _capture_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return sources.capture_file_stream(spark, tables.table_path(data_dir, "feed_captures"))


def resume_captured_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole feed events of the captures with their ids, repeats after a reconnect left out."""
    root = session.new_work_dir(spark, "resume_captured_events")
    return run_captured_events(spark, _capture_stream(spark, data_dir), root)


def unpublished_capture_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured events that had not reached the topic an hour after they happened."""
    root = session.new_work_dir(spark, "unpublished_capture_alerts")
    messages, lines = _feed_stream(spark, data_dir), _capture_stream(spark, data_dir)
    return run_unpublished_alerts(spark, messages, lines, root, topic_partitions(spark, data_dir), ended=True)


def stream_event_time_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly creations per domain, closed by the event-time watermark."""
    root = session.new_work_dir(spark, "stream_event_time_domain_counts")
    return event_time.run_hourly_counts(spark, _feed_stream(spark, data_dir), root)
