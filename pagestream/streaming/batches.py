"""Idempotent micro-batch output and the stream's arrival clock.

``foreachBatch`` runs a batch at least once: after a failure Spark replays
the batch with the same id and the same input.  Every table a handler
writes is therefore partitioned by ``batch_id`` and written with dynamic
partition overwrite, so a replay replaces exactly what the first attempt
wrote and never appends twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch_id")
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored table, or an empty one with ``schema`` if nothing is written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def batch_order(batch_id):
    """Place of a batch among all, where ``-n - 2`` stands for the end of input after batch ``n``."""
    if isinstance(batch_id, int):
        return 2 * batch_id if batch_id >= 0 else 2 * (-batch_id - 2) + 1
    return F.when(batch_id >= 0, 2 * batch_id).otherwise(2 * (-batch_id - 2) + 1)


class ReplacedTable:
    """State of a stream that some batches replace as a whole, so that it stays small.

    The table lies in one of two folders.  To replace it, the new rows are
    written to the other folder, a marker makes that one current, and the old
    one is emptied.  The marker is written last, so a batch that runs again
    either finds the old folder whole or has nothing left to do.
    """

    def __init__(self, path: str, schema: str):
        self.folders = [f"{path}_0", f"{path}_1"]
        self.markers = f"{path}_changes"
        self.schema = f"{schema}, batch_id BIGINT"

    def _markers(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.markers, "folder INT, batch_id BIGINT")

    def _current(self, spark: SparkSession, before: int | None = None) -> int:
        """The folder in use, as the given batch found it or as it is now."""
        markers, order = self._markers(spark), batch_order(F.col("batch_id"))
        if before is not None:
            markers = markers.filter(order < batch_order(before))
        return markers.agg(F.max_by("folder", order)).first()[0] or 0

    def was_replaced_by(self, spark: SparkSession, batch_id: int) -> bool:
        """Whether this batch has replaced the table; empties what it may have left."""
        if self._markers(spark).filter(F.col("batch_id") == batch_id).isEmpty():
            return False
        self._empty(spark, 1 - self._current(spark))
        return True

    def rows(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The rows there are now, or those that the given batch found."""
        held = read_table(spark, self.folders[self._current(spark, before)], self.schema)
        # a batch that was stopped may have added its rows already
        return (held if before is None or before < 0 else held.filter(F.col("batch_id") < before)).drop("batch_id")

    def add(self, rows: DataFrame, batch_id: int) -> None:
        write_batch(rows, self.folders[self._current(rows.sparkSession, batch_id)], batch_id)

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Make ``rows``, which may come from the table itself, its only content."""
        spark = rows.sparkSession
        current = self._current(spark, batch_id)
        self._write(rows.withColumn("batch_id", F.lit(max(batch_id, -batch_id - 2)).cast("bigint")), 1 - current)
        write_batch(spark.range(1).select(F.lit(1 - current).alias("folder")), self.markers, batch_id)
        self._empty(spark, current)

    def _write(self, rows: DataFrame, folder: int) -> None:
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy("batch_id").parquet(self.folders[folder])

    def _empty(self, spark: SparkSession, folder: int) -> None:
        self._write(spark.createDataFrame([], self.schema), folder)


# Clock readings travel as UTC text with microseconds, never as Python
# datetimes, which would pick up the machine's zone.
CLOCK_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
CLOCK_SCHEMA = (
    "partition INT, first_arrival TIMESTAMP, last_arrival TIMESTAMP, closed TIMESTAMP, batch_id BIGINT"
)


class ArrivalClock:
    """The arrival time up to which every topic partition has been read.

    Messages of one partition are read in arrival order, but one partition may
    be read far ahead of another.  The clock therefore stands at the smallest
    of the partitions' latest arrivals.  ``partitions`` lists all partitions of
    the topic, so that one not yet seen holds the clock back; without the list,
    only partitions already seen do.

    Each batch stores the running values of all partitions, so the next one
    reads a single record, and a replay finds what the first attempt found.
    """

    def __init__(self, path: str, partitions: tuple[int, ...] | None = None):
        self.path = path
        self.partitions = partitions

    def _last(self, clock: DataFrame, batch_id: int | None = None) -> int:
        earlier = clock.filter(F.col("batch_id") >= 0)
        if batch_id is not None:
            earlier = earlier.filter(F.col("batch_id") < batch_id)
        last = earlier.agg(F.max("batch_id")).first()[0]
        return -1 if last is None else last

    def advance(self, batch: DataFrame, batch_id: int):
        """Record the arrivals of a batch, rejected messages included.

        Returns the earliest arrival and the clock before and after the batch.
        """
        clock = read_table(batch.sparkSession, self.path, CLOCK_SCHEMA)
        last = self._last(clock, batch_id)
        # the record of the batch before, and of an end of input declared after it
        known = clock.filter(F.col("batch_id").isin(last, -last - 2)).drop("batch_id")
        mine = batch.groupBy("partition").agg(
            F.min("arrived").alias("first_arrival"), F.max("arrived").alias("last_arrival"), F.lit(None).cast("timestamp").alias("closed")
        )
        before = known.agg(F.date_format(F.max("closed"), CLOCK_TEXT)).first()[0]
        merged = known.unionByName(mine).groupBy("partition").agg(
            F.min("first_arrival").alias("first_arrival"), F.max("last_arrival").alias("last_arrival")
        )
        reached = F.min("last_arrival")
        if self.partitions is not None:
            expected = F.col("partition").isin(*self.partitions)
            complete = F.count_distinct(F.when(expected, F.col("partition"))) == len(set(self.partitions))
            reached = F.when(complete, F.min(F.when(expected, F.col("last_arrival"))))
        row = merged.agg(
            F.date_format(F.min("first_arrival"), CLOCK_TEXT).alias("first"),
            F.date_format(F.greatest(reached, clock_time(before)), CLOCK_TEXT).alias("after"),
        ).first()
        write_batch(merged.withColumn("closed", clock_time(row["after"])), self.path, batch_id)
        return row["first"], before, row["after"]

    def end(self, spark: SparkSession):
        """Move the clock to the greatest arrival, as no partition has more to come.

        Returns the earliest arrival, the clock before and after, and the last batch.
        """
        clock = read_table(spark, self.path, CLOCK_SCHEMA)
        last = self._last(clock)
        record = clock.filter(F.col("batch_id") == last).drop("batch_id")
        row = record.agg(
            *(F.date_format(c, CLOCK_TEXT).alias(n) for n, c in (
                ("first", F.min("first_arrival")), ("before", F.max("closed")), ("after", F.max("last_arrival"))
            ))
        ).first()
        write_batch(record.withColumn("closed", clock_time(row["after"])), self.path, -last - 2)
        return row["first"], row["before"], row["after"], last


def clock_time(text: str | None):
    """A clock reading returned by :meth:`ArrivalClock.advance` as a column."""
    return F.to_timestamp(F.lit(text).cast("string"), CLOCK_TEXT)


def child(root: str, name: str) -> str:
    return os.path.join(root, name)
