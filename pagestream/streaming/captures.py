"""Streams of captured feed lines: whole events, and events that the topic lacks."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestream import schemas
from pagestream.functions import times
from pagestream.operators import captured
from pagestream.operators import events as ev
from pagestream.streaming import ingest
from pagestream.streaming.batches import ArrivalClock, ReplacedTable, batch_order, child, clock_time, read_table, write_batch

LINES_SCHEMA = "capture_id STRING, line_no BIGINT, value STRING"
EVENTS_SCHEMA = "capture_id STRING, line_no BIGINT, event_id STRING, payload STRING, batch_id BIGINT"


class CapturedEventsBatch:
    """Store the events that end in a batch; lines of unfinished ones wait for the next.

    A capture's lines must come in order, over any number of batches.
    """

    def __init__(self, root: str):
        self.open = ReplacedTable(child(root, "open_lines"), LINES_SCHEMA)
        self.events = child(root, "captured_events")

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        if self.open.was_replaced_by(spark, batch_id):
            return
        rows = self.open.rows(spark, batch_id).unionByName(lines.select("capture_id", "line_no", "value"))
        write_batch(captured.whole_events(rows), self.events, batch_id)
        self.open.replace(captured.open_lines(rows), batch_id)


def captured_events(spark: SparkSession, root: str) -> DataFrame:
    """The stored events, each once, although the feed repeats some after a reconnect."""
    return captured.without_repeats(read_table(spark, child(root, "captured_events"), EVENTS_SCHEMA))


#: The topic should carry a captured event this many hours after it happened.
PUBLISHED_WITHIN = 1
ALERT_FIELDS = [name for name in schemas.EVENT_FIELDS if name != "hour_start"]
_EVENT = "dt TIMESTAMP, domain STRING, page_id BIGINT, page_title STRING, uri STRING, user_name STRING, user_id BIGINT, is_bot BOOLEAN"


def both_streams(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """Topic messages and captured lines as one stream, so that one checkpoint covers both."""
    return messages.select("partition", "offset", "timestamp", "value").unionByName(
        lines.select("capture_id", "line_no", F.col("value").alias("line")), allowMissingColumns=True
    )


class UnpublishedBatch:
    """List captured events that did not reach the topic in time.

    Topic events go to ``page_creates``.  A captured event waits until every
    topic partition has been read beyond its deadline, and is then looked up
    there, in the dates of the events that are due.  So it does not matter which
    stream is ahead, and only events before their deadline are kept as state.
    """

    def __init__(self, root: str, partitions: tuple[int, ...] | None = None):
        self.root = root
        self.clock = ArrivalClock(child(root, "clock"), partitions)
        self.topic = ingest.IngestBatch(root)
        self.waiting = ReplacedTable(child(root, "waiting"), _EVENT)
        self.alerts = child(root, "alerts")

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        if self.waiting.was_replaced_by(spark, batch_id):
            return
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            messages = rows.filter("partition IS NOT NULL").select("partition", "offset", "timestamp", "value")
            self.topic(messages, batch_id)
            _, _, after = self.clock.advance(messages.withColumnRenamed("timestamp", "arrived"), batch_id)
            lines = rows.filter("capture_id IS NOT NULL").select("capture_id", "line_no", F.col("line").alias("value"))
            new = ev.capture_events(lines).select(ALERT_FIELDS)
            self._decide(self.waiting.rows(spark, batch_id).unionByName(new).distinct(), clock_time(after), batch_id)
        finally:
            rows.unpersist()

    def end(self, spark: SparkSession) -> None:
        """Decide what the messages read so far can decide, as no partition has more to come."""
        _, _, after, last = self.clock.end(spark)
        if not self.waiting.was_replaced_by(spark, -last - 2):
            self._decide(self.waiting.rows(spark, -last - 2), clock_time(after), -last - 2)

    def _decide(self, events: DataFrame, clock: Column, batch_id: int) -> None:
        spark = events.sparkSession
        is_due = F.coalesce(F.col("dt") + times.hours(PUBLISHED_WITHIN) < clock, F.lit(False))
        due = events.filter(is_due)
        first, last = due.agg(F.to_date(F.min("dt")), F.to_date(F.max("dt"))).first()
        if first is not None:
            in_time = ingest.page_creates(spark, self.root).filter(
                F.col("event_date").between(F.lit(first), F.lit(last)) & (F.col("arrived") <= F.col("dt") + times.hours(PUBLISHED_WITHIN))
            )
            known = read_table(spark, self.alerts, f"{_EVENT}, batch_id BIGINT").filter(F.col("batch_id") < batch_order(batch_id))
            missing = due.join(in_time.select(ALERT_FIELDS), ALERT_FIELDS, "left_anti").join(known.select(ALERT_FIELDS), ALERT_FIELDS, "left_anti")
            write_batch(missing, self.alerts, batch_order(batch_id))
        self.waiting.replace(events.filter(~is_due), batch_id)


def unpublished_events(spark: SparkSession, root: str) -> DataFrame:
    """All captured events listed so far, each once."""
    return read_table(spark, child(root, "alerts"), f"{_EVENT}, batch_id BIGINT").drop("batch_id")
