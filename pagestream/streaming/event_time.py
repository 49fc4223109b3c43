"""Hourly creations per domain closed by event time, with Spark's watermark.

This is the classic live report: an hour is counted once the stream's event
time has moved an hour past its end, then it is emitted once and never
revised; an event for an already closed hour is dropped from the report
(it still reaches the event table and the keyed tables, which do not go
through this branch).  Spark keeps the per-hour counts in its state store,
evicts them at the watermark and writes each closed hour exactly once to a
file sink whose commit log makes restarts safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestream.operators import events as ev
from pagestream.streaming.batches import child

LATENESS = "1 hour"
OUTPUT_SCHEMA = "time_start TIMESTAMP, time_end TIMESTAMP, domain STRING, amount BIGINT"


def hourly_counts(messages: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Streaming (time_start, time_end, domain, amount) in append mode."""
    events = ev.feed_events(messages)
    return (
        events.withWatermark("dt", lateness)
        .groupBy(F.window("dt", "1 hour").alias("w"), "domain")
        .agg(F.count(F.lit(1)).alias("amount"))
        .select(
            F.col("w.start").alias("time_start"), F.col("w.end").alias("time_end"), "domain", "amount"
        )
    )


def run_hourly_counts(spark: SparkSession, messages: DataFrame, root: str, lateness: str = LATENESS) -> DataFrame:
    """Run to the end of the available input; returns every hour emitted so far."""
    query = (
        hourly_counts(messages, lateness)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", child(root, "output"))
        .option("checkpointLocation", child(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(OUTPUT_SCHEMA).parquet(child(root, "output"))
