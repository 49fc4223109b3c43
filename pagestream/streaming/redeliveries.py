"""Ingest that stores an event once, although messages are delivered again.

A copy of a message is a redelivery if the copy before it arrived at most an
hour earlier; after a longer break it counts as a new event.  The event's own
time plays no part, so no event is left out for being old.

Whether a message is a redelivery is decided once every topic partition has
been read beyond its arrival.  Until then it waits; after that, only the
digests of the last hour's messages are remembered.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagestream.functions import times
from pagestream.operators import events as ev
from pagestream.streaming import ingest
from pagestream.streaming.batches import ArrivalClock, ReplacedTable, batch_order, child, clock_time, write_batch

#: Copies further apart than this many hours are separate events.
REDELIVERED_WITHIN = 1
# rows without ``waiting`` stand for the latest copy of a message already decided
COPIES_SCHEMA = "partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY, digest BINARY, waiting BOOLEAN"


def first_deliveries(copies: DataFrame) -> DataFrame:
    """``partition`` and ``offset`` of the waiting messages that are no redeliveries.

    In any minute, only a message's first copy can be one.  So copies are
    first combined per minute, and a message that arrives in masses leaves one
    row a minute to be looked at in order.
    """
    minutes = copies.groupBy("digest", F.date_trunc("minute", "timestamp").alias("minute")).agg(
        F.min(F.struct("timestamp", "partition", "offset", "waiting")).alias("first"), F.max("timestamp").alias("last")
    )
    before = F.lag("last").over(Window.partitionBy("digest").orderBy("minute"))
    is_new = before.isNull() | (F.col("first.timestamp") > before + times.hours(REDELIVERED_WITHIN))
    return minutes.withColumn("is_new", is_new).filter("is_new AND first.waiting").select("first.partition", "first.offset")


class IngestOnceBatch:
    """Write the messages that a batch decides to ``page_creates`` and the quarantine table."""

    def __init__(self, root: str, partitions: tuple[int, ...] | None = None):
        self.clock = ArrivalClock(child(root, "clock"), partitions)
        self.copies = ReplacedTable(child(root, "copies"), COPIES_SCHEMA)
        self.tables = ingest.IngestBatch(root)

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        spark = messages.sparkSession
        if self.copies.was_replaced_by(spark, batch_id):
            return
        _, _, after = self.clock.advance(messages.withColumnRenamed("timestamp", "arrived"), batch_id)
        new = messages.select(
            "partition", "offset", "timestamp", "value", F.unhex(F.sha2(F.coalesce("value", F.lit(b"")), 256)).alias("digest"), F.lit(True).alias("waiting")
        )
        self._decide(self.copies.rows(spark, batch_id).unionByName(new), F.col("timestamp") < clock_time(after), after, batch_id)

    def end(self, spark: SparkSession) -> None:
        """Decide the messages still waiting, as no partition has more to come."""
        _, _, after, last = self.clock.end(spark)
        if last >= 0 and not self.copies.was_replaced_by(spark, -last - 2):
            self._decide(self.copies.rows(spark, -last - 2), F.lit(True), after, -last - 2)

    def _decide(self, copies: DataFrame, is_past: Column, after: str | None, batch_id: int) -> None:
        copies = copies.withColumn("past", F.coalesce(~F.col("waiting") | is_past, F.lit(False))).persist(StorageLevel.MEMORY_AND_DISK)
        past = copies.filter("past")
        decoded = ingest.decode_batch(past.filter("waiting")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            events = ingest.stored_events(decoded).join(first_deliveries(past), ["partition", "offset"], "left_semi")
            # numbers below 0 are those of repairs
            write_batch(ingest.without_erased(events, self.tables.root), self.tables.page_creates, batch_order(batch_id), ("event_date",))
            write_batch(ev.rejected(decoded), self.tables.quarantine, batch_order(batch_id))
            latest = past.groupBy("digest").agg(F.max("timestamp").alias("timestamp"))
            remembered = latest.filter(F.col("timestamp") >= clock_time(after) - times.hours(REDELIVERED_WITHIN))
            waiting = copies.filter("NOT past").drop("past")
            self.copies.replace(waiting.unionByName(remembered.withColumn("waiting", F.lit(False)), allowMissingColumns=True), batch_id)
        finally:
            decoded.unpersist()
            copies.unpersist()
