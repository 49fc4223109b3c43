"""Batch readers for the raw inputs, with declared schemas and pruned columns.

Each reader takes the folder that holds the tables (``<name>.parquet``), so
the same code runs on local files or on a shared file system.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from pagestream import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def _read(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread an input read by fewer tasks than there are cores.

    Parquet splits follow row groups, so a small table written as a few
    large row groups is scanned by a few tasks.  Decoding JSON is CPU-bound,
    so such an input is redistributed round-robin over the cores first.  A
    large input already has many splits and is left as it is: no shuffle.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without the RDD API (Spark Connect) read the input as it is.
        return df
    if splits < cores:
        return df.repartition(cores)
    return df


def feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event topic as a consumer reads it."""
    return spread(_read(spark, data_dir, "feed_messages", schemas.FEED_MESSAGE))


def feed_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured feed lines; their payloads are decoded as JSON too."""
    return spread(_read(spark, data_dir, "feed_captures", schemas.CAPTURE_LINE))


def buffer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "buffer_rows", schemas.BUFFER_ROW)


# Fields keep their white space and line breaks; a quote inside one is doubled.
_BUFFER_CSV = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_buffer_csv(rows: DataFrame, path: str) -> None:
    """Save buffer rows as CSV: null is an empty field, empty text a quoted one."""
    rows.select(*schemas.BUFFER_ROW.names).write.options(**_BUFFER_CSV).csv(path)


def buffer_csv(spark: SparkSession, path: str) -> DataFrame:
    """The buffer in its CSV form: header, all text, fields may span lines.

    Spark turns every text that equals ``nullValue`` into null, so that is set
    to a text which no field holds; empty fields are null all the same.
    """
    return (
        spark.read.schema(schemas.BUFFER_ROW)
        .options(**_BUFFER_CSV, multiLine=True, nullValue=uuid.uuid4().hex)
        .csv(path)
    )


def legacy_user_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "legacy_user_dates", schemas.LEGACY_USER_DATE)


def quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages that an earlier decoder set aside."""
    return _read(spark, data_dir, "quarantined_messages", schemas.QUARANTINED_MESSAGE)


def lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "lookup_requests", schemas.LOOKUP_REQUEST)
