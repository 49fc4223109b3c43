"""Streaming readers: the event topic (Kafka or files) and capture files."""

from __future__ import annotations

import glob
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestream import schemas


def _file_source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    """A file stream over a folder of Parquet files, or over one file.

    The file source lists folders; a single file is addressed through a
    glob that matches only it, with its folder as the base path.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        pattern = os.path.join(folder, glob.escape(name[:-1]) + f"[{name[-1]}]")
        return reader.option("basePath", folder).parquet(pattern)
    return reader.parquet(path)


def feed_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic messages landed as Parquet files, with the consumer's columns."""
    return _file_source(spark, path, schemas.FEED_MESSAGE, max_files_per_trigger)


def feed_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """The live topic through Spark's Kafka source (every partition).

    Needs the ``spark-sql-kafka`` package on the classpath.  Columns match
    :func:`feed_file_stream`, so every job accepts either.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    raw = reader.load()
    return raw.select(
        "key",
        "value",
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("timestampType").alias("timestamp_type"),
    )


def capture_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return _file_source(spark, path, schemas.CAPTURE_LINE, max_files_per_trigger)
