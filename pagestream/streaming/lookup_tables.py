"""Lookup tables laid out so that a key is found in one file, and new rows join without moving old ones.

Each table is dealt to buckets by its key and sorted inside them, with Bloom
filters on its columns.  A lookup reads the one bucket of its key.  New rows are
compared with the stored ones bucket by bucket, so only the new ones are
shuffled, and what the table lacks is appended.
"""

from __future__ import annotations

from contextlib import contextmanager
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestream.streaming.batches import child

#: Files that a table's keys are dealt to.  It is part of the layout: a stored table keeps the number it began with.
BUCKETS = 64
#: The key of each table and its type; all of them list page addresses.
KEYS = {"domains_and_articles": ("domain", "STRING"), "user_pages": ("user_id", "BIGINT"), "page_uris": ("page_id", "BIGINT")}


def _opened(spark: SparkSession, root: str, name: str, buckets: int) -> str:
    """The catalog's name of the table under ``root``, which is created if there is none."""
    key, kind = KEYS[name]
    path = child(root, name)
    table = f"{name}_{sha256(path.encode()).hexdigest()[:16]}"
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table} ({key} {kind}, uri STRING) USING parquet
        OPTIONS ('parquet.bloom.filter.enabled#{key}' 'true', 'parquet.bloom.filter.enabled#uri' 'true')
        CLUSTERED BY ({key}) SORTED BY ({key}, uri) INTO {int(buckets)} BUCKETS LOCATION '{path.replace("'", "\\'")}'"""
    )
    return table


@contextmanager
def joined_by_bucket(spark: SparkSession, buckets: int):
    """Let joins on key and address use the buckets, which are dealt by key alone.

    Spark would shuffle both sides if it had more partitions than there are buckets.
    """
    settings = {"spark.sql.requireAllClusterKeysForCoPartition": "false", "spark.sql.shuffle.partitions": str(buckets)}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def missing_rows(spark: SparkSession, rows: DataFrame, root: str, name: str, buckets: int = BUCKETS) -> DataFrame:
    """The distinct rows that the stored table lacks."""
    stored = spark.table(_opened(spark, root, name, buckets)).hint("merge")
    key = KEYS[name][0]
    return rows.select(key, "uri").repartition(buckets, key).distinct().join(stored, [key, "uri"], "left_anti")


def add_rows(spark: SparkSession, rows: DataFrame, root: str, name: str, buckets: int = BUCKETS) -> None:
    """Add what the table lacks.  Adding rows again changes nothing."""
    with joined_by_bucket(spark, buckets):
        missing_rows(spark, rows, root, name, buckets).write.insertInto(_opened(spark, root, name, buckets))


def uris_of(spark: SparkSession, root: str, name: str, value: str | int, buckets: int = BUCKETS) -> DataFrame:
    """The addresses stored under one key, ascending."""
    key, kind = KEYS[name]
    table = spark.table(_opened(spark, root, name, buckets))
    return table.filter(F.col(key) == F.lit(value).cast(kind)).select("uri").orderBy("uri")
