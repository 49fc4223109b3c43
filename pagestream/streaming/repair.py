"""Add events to ``page_creates`` that the topic stream missed or once refused.

Both jobs add only what the table lacks, so they can run again after a stop at
any point.  Their rows carry negative batch ids, which the stream never uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestream import schemas
from pagestream.operators import events as ev
from pagestream.streaming import ingest
from pagestream.streaming.batches import child, read_table, write_batch

BACKFILL_SCHEMA = (
    "capture_id STRING, line_no BIGINT, dt TIMESTAMP, domain STRING, page_id BIGINT, page_title STRING, "
    "uri STRING, user_name STRING, user_id BIGINT, is_bot BOOLEAN, hour_start TIMESTAMP, event_date DATE, batch_id BIGINT"
)
RELEASED_SCHEMA = "partition INT, offset BIGINT, batch_id BIGINT"


def _next_load(*tables: DataFrame) -> int:
    """A load number that none of the tables has, so that no earlier load is overwritten."""
    return min(table.agg(F.least(F.min("batch_id"), F.lit(0))).first()[0] for table in tables) - 1


def missing_events(captured: DataFrame, stored: DataFrame) -> DataFrame:
    """Captured events that equal no stored one in all fields, once each, with their first line."""
    first = captured.groupBy(*schemas.EVENT_FIELDS).agg(F.min(F.struct("capture_id", "line_no")).alias("_at"))
    return first.join(stored, schemas.EVENT_FIELDS, "left_anti").select(
        "_at.capture_id", "_at.line_no", *schemas.EVENT_FIELDS, F.to_date("dt").alias("event_date")
    )


def backfill_captures(spark: SparkSession, captured: DataFrame, root: str) -> DataFrame:
    """Add the captured events that ``root``/page_creates lacks; returns them.

    The rows are first kept under ``root``/backfills with the capture lines
    they come from.  Only the dates of the captures are compared.  Positions on
    the topic and arrival times stay null.
    """
    stored = ingest.page_creates(spark, root)
    backfills = child(root, "backfills")
    load = _next_load(stored, read_table(spark, backfills, BACKFILL_SCHEMA))
    first, last = captured.agg(F.min("dt").cast("date"), F.max("dt").cast("date")).first()
    dates = stored.filter(F.col("event_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    write_batch(ingest.without_erased(missing_events(captured, dates), root), backfills, load)
    added = read_table(spark, backfills, BACKFILL_SCHEMA).filter(F.col("batch_id") == load).drop("batch_id")
    rows = added.select(
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        *schemas.EVENT_FIELDS,
        F.lit(None).cast("timestamp").alias("arrived"),
        "event_date",
    )
    write_batch(rows, child(root, "page_creates"), load, ("event_date",))
    return added


def still_quarantined(spark: SparkSession, quarantined: DataFrame, root: str) -> DataFrame:
    """The quarantined messages that no replay has released, each once, unchanged."""
    released = read_table(spark, child(root, "released"), RELEASED_SCHEMA)
    return quarantined.dropDuplicates(["partition", "offset"]).join(released, ["partition", "offset"], "left_anti")


def replay_quarantine(spark: SparkSession, quarantined: DataFrame, root: str) -> DataFrame:
    """Decode quarantined messages again and move those now accepted; returns the moved rows.

    A message whose position ``page_creates`` already holds is only released.
    Messages are released after they are stored, so a stop in between loses
    none, and the next run finds them stored.
    """
    stored = ingest.page_creates(spark, root)
    load = _next_load(stored, read_table(spark, child(root, "released"), RELEASED_SCHEMA))
    waiting = still_quarantined(spark, quarantined, root).withColumn("partition", F.col("partition").cast("int"))
    accepted = ingest.stored_events(ev.decode_messages(waiting))
    new = accepted.join(stored.select("partition", "offset"), ["partition", "offset"], "left_anti")
    write_batch(ingest.without_erased(new, root), child(root, "page_creates"), load, ("event_date",))
    write_batch(accepted.select("partition", "offset"), child(root, "released"), load)
    return ingest.page_creates(spark, root).filter(F.col("batch_id") == load).drop("batch_id")
