"""Publish captured feed events to the event topic, as the feed producer does.

Each ``data:`` payload that parses as one JSON object becomes one keyless
message whose value is the payload text itself (so it parses to the same
JSON value, all fields kept).  Payloads that do not parse are skipped and
counted per batch; the stream goes on.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestream.functions import json_event
from pagestream.operators import events as ev
from pagestream.streaming.batches import child, read_table, write_batch


def publishable(payloads: DataFrame) -> DataFrame:
    """Payload rows with ``_is_object``: does the text parse as one object."""
    parsed = F.from_json(F.col("payload"), "_corrupt STRING", json_event.JSON_OPTIONS)
    ok = (
        parsed.isNotNull()
        & parsed["_corrupt"].isNull()
        & json_event.is_single_value(F.col("payload"))
    )
    return payloads.withColumn("_is_object", F.coalesce(ok, F.lit(False)))


class FileTopic:
    """A topic kept as Parquet files, one folder per batch (replay-safe)."""

    def __init__(self, path: str):
        self.path = path

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        write_batch(messages.select("capture_id", "line_no", "value"), self.path, batch_id)


class KafkaTopic:
    """A Kafka topic through Spark's Kafka sink; messages carry no key.

    Kafka writes are at-least-once: a replayed batch may publish twice, as a
    producer retry would.  Needs the ``spark-sql-kafka`` package.
    """

    def __init__(self, bootstrap_servers: str, topic: str):
        self.bootstrap_servers = bootstrap_servers
        self.topic = topic

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        (
            messages.select(F.encode("value", "UTF-8").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", self.bootstrap_servers)
            .option("topic", self.topic)
            .save()
        )


class PublishBatch:
    """``foreachBatch`` handler: publish a batch of capture lines in order."""

    def __init__(self, topic, root: str):
        self.topic = topic
        self.skipped = child(root, "skipped")

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        rows = publishable(ev.sse_payloads(lines))
        rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # Lines keep their capture order inside each task.  They are not
            # gathered per capture: one capture may hold most of the lines, and
            # keyless messages are spread over the topic's partitions anyway.
            messages = (
                rows.filter(F.col("_is_object"))
                .select("capture_id", "line_no", F.col("payload").alias("value"))
                .sortWithinPartitions("capture_id", "line_no")
            )
            self.topic.publish(messages, batch_id)
            skipped = rows.filter(~F.col("_is_object")).agg(F.count(F.lit(1)).alias("skipped"))
            write_batch(skipped, self.skipped, batch_id)
        finally:
            rows.unpersist()


def skipped_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, child(root, "skipped"), "skipped BIGINT, batch_id BIGINT")
