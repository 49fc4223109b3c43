"""Continuous ingest of the topic into the event table and the keyed tables.

Decoding is stateless and runs on the stream; each micro-batch is then
written once per output through ``foreachBatch``.  No watermark is applied
here: late events must still reach these tables.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestream.operators import events as ev
from pagestream.operators import keyed
from pagestream.sources.tables import spread
from pagestream.streaming.batches import child, read_table, write_batch

PAGE_CREATES_SCHEMA = (
    "partition INT, offset BIGINT, dt TIMESTAMP, domain STRING, page_id BIGINT, "
    "page_title STRING, uri STRING, user_name STRING, user_id BIGINT, is_bot BOOLEAN, "
    "hour_start TIMESTAMP, arrived TIMESTAMP, event_date DATE, batch_id BIGINT"
)
QUARANTINE_SCHEMA = "partition INT, offset BIGINT, value BINARY, reason STRING, batch_id BIGINT"


def erased_users(spark: SparkSession, root: str) -> DataFrame:
    """The names of users whose creations must not be stored under ``root``."""
    return read_table(spark, child(root, "erased_users"), "user_name STRING, batch_id BIGINT").select("user_name").distinct()


def without_erased(events: DataFrame, root: str) -> DataFrame:
    """The events of users that were not erased."""
    names = erased_users(events.sparkSession, root)
    if not names.inputFiles():
        return events
    return events.join(names, "user_name", "left_anti").select(events.columns)


def stored_events(decoded: DataFrame) -> DataFrame:
    """Accepted rows in the stored layout, with their date partition."""
    return ev.accepted(decoded).withColumn("event_date", F.to_date("dt"))


class DecodedBatch:
    """``foreachBatch`` handler that decodes a micro-batch once for all that it stores."""

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        decoded = decode_batch(messages).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.store(decoded, batch_id)
        finally:
            decoded.unpersist()

    def store(self, decoded: DataFrame, batch_id: int) -> None:
        raise NotImplementedError


class IngestBatch(DecodedBatch):
    """Write one micro-batch to ``page_creates`` and the quarantine table.

    ``page_creates`` is partitioned by ``event_date`` (time-range queries
    prune to the dates they need) and then by ``batch_id`` (replays
    overwrite only their own files).
    """

    def __init__(self, root: str):
        self.root = root
        self.page_creates = child(root, "page_creates")
        self.quarantine = child(root, "quarantine")

    def store(self, decoded: DataFrame, batch_id: int) -> None:
        write_batch(without_erased(stored_events(decoded), self.root), self.page_creates, batch_id, ("event_date",))
        write_batch(ev.rejected(decoded), self.quarantine, batch_id)


def page_creates(spark: SparkSession, root: str) -> DataFrame:
    """The stored events.  An erasure may leave rows without content, which are none."""
    return read_table(spark, child(root, "page_creates"), PAGE_CREATES_SCHEMA).filter("dt IS NOT NULL")


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, child(root, "quarantine"), QUARANTINE_SCHEMA)


# ----------------------------------------------------------------------------
# Keyed tables
# ----------------------------------------------------------------------------

KEYED_TABLES = ("domains_and_articles", "user_pages", "page_uris", "user_dates")
DELTA_SCHEMAS = {
    "domains_and_articles": "domain STRING, uri STRING, batch_id BIGINT",
    "user_pages": "user_id BIGINT, uri STRING, batch_id BIGINT",
    "page_uris": "page_id BIGINT, uri STRING, batch_id BIGINT",
    "user_dates": (
        "user_id BIGINT, dt TIMESTAMP, uri STRING, user_name STRING, "
        "written STRUCT<arrived: TIMESTAMP, partition: INT, offset: BIGINT>, batch_id BIGINT"
    ),
}


class FanOutBatch(DecodedBatch):
    """Upsert one micro-batch into the four keyed tables.

    Each table is a set of per-batch deltas, deduplicated within the batch;
    readers apply the primary key (and last-write-wins for ``user_dates``)
    over all deltas, see :func:`keyed_table`.  Replaying a batch rewrites
    its own delta, so the tables never change on a replay.
    """

    def __init__(self, root: str):
        self.root = root

    def store(self, decoded: DataFrame, batch_id: int) -> None:
        rows = without_erased(ev.accepted(decoded), self.root)
        deltas = {
            "domains_and_articles": keyed.domains_and_articles(rows),
            "user_pages": keyed.user_pages(rows),
            "page_uris": keyed.page_uris(rows),
            "user_dates": keyed.user_dates_versions(rows),
        }
        for name, delta in deltas.items():
            write_batch(delta, child(self.root, name), batch_id)


class IngestAndFanOutBatch(DecodedBatch):
    """Write one micro-batch to the tables of both handlers above, decoding it once."""

    def __init__(self, root: str, keyed_root: str):
        self.handlers = IngestBatch(root), FanOutBatch(keyed_root)

    def store(self, decoded: DataFrame, batch_id: int) -> None:
        for handler in self.handlers:
            handler.store(decoded, batch_id)


def base_path(root: str, name: str) -> str:
    return child(root, f"{name}_base")


def base_and_deltas(spark: SparkSession, root: str, name: str) -> tuple[DataFrame, int]:
    """The rows of the newest base and of all deltas after it, and the last batch in that base.

    A base carries the id of the last batch merged into it, so a replay of an
    older batch, whose delta it already holds, is not read again.
    """
    deltas = read_table(spark, child(root, name), DELTA_SCHEMAS[name])
    bases = read_table(spark, base_path(root, name), DELTA_SCHEMAS[name])
    merged = bases.agg(F.max("batch_id")).first()[0]
    if merged is None:
        return deltas.filter("uri IS NOT NULL"), -1
    base = bases.filter(F.col("batch_id") == merged)
    return base.unionByName(deltas.filter(F.col("batch_id") > merged)).filter("uri IS NOT NULL"), merged


def with_primary_key(rows: DataFrame, name: str) -> DataFrame:
    rows = rows.drop("batch_id")
    return keyed.latest_user_dates(rows) if name == "user_dates" else rows.distinct()


def keyed_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current content of one keyed table, primary key applied."""
    rows, _ = base_and_deltas(spark, root, name)
    return with_primary_key(rows, name).drop("written")


def compact_keyed_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Merge a keyed table's deltas into a new base, which later reads start from.

    The base appears in one step when its write commits; a run that stops
    before leaves the old base and the deltas in use.  Without new deltas
    nothing is written.  Returns the base.
    """
    rows, merged = base_and_deltas(spark, root, name)
    last = rows.agg(F.max("batch_id")).first()[0]
    if last is not None and last > merged:
        write_batch(with_primary_key(rows, name), base_path(root, name), last)
        merged = last
    bases = read_table(spark, base_path(root, name), DELTA_SCHEMAS[name])
    return bases.filter((F.col("batch_id") == merged) & F.col("uri").isNotNull()).drop("batch_id", "written")


def keyed_table_sizes(spark: SparkSession, root: str) -> DataFrame:
    parts = [
        keyed_table(spark, root, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in KEYED_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def decode_batch(messages: DataFrame) -> DataFrame:
    """Decode one micro-batch of topic messages (all of them, with reasons).

    Decoding runs inside the batch so that a batch read by few tasks can be
    spread over the cores first; it is persisted by the handlers because
    each writes several outputs from it.  Only rejected messages keep their
    raw ``value``, which is most of a message and which nothing else reads.
    """
    decoded = ev.decode_messages(spread(messages))
    return decoded.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))


def start_batches(
    stream: DataFrame,
    handler,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
):
    """Start a checkpointed ``foreachBatch`` query over a stream."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_until_caught_up(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

