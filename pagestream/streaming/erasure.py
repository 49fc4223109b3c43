"""Erase the creations of named users from the stored tables.

Their names go on a list that ingest, fan-out and the repair jobs follow, so
messages that are read again bring nothing back.  What is left of each table is
first written beside it and counted, and then put in its place.  A run that was
stopped is completed by the next one: before the counts are stored it starts
over, and after that it only puts the rows in place once more.

Of ``page_creates``, only the partitions that hold such events are rewritten.
The streams that write the tables must have caught up and stopped meanwhile.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestream.operators import keyed
from pagestream.streaming import ingest
from pagestream.streaming.batches import child, read_table, write_batch

_COUNTS = "table_name STRING, removed BIGINT, row_count BIGINT, batch_id BIGINT"
_BUILDERS = {
    "domains_and_articles": (keyed.domains_and_articles, ("domain", "uri")),
    "user_pages": (keyed.user_pages, ("user_id", "uri")),
    "page_uris": (keyed.page_uris, ("page_id", "uri")),
    "user_dates": (keyed.user_dates_versions, ("user_id", "dt", "uri")),
}


_PARTITIONS = {"page_creates": ["event_date", "batch_id"]} | {name: ["batch_id"] for name in _BUILDERS}
_SCHEMAS = {"page_creates": ingest.PAGE_CREATES_SCHEMA} | ingest.DELTA_SCHEMAS


def _stage(rows: DataFrame, work: str, name: str) -> None:
    """Write rows to a folder that only erasures use, in place of those of an earlier one."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*_PARTITIONS[name]).parquet(child(work, name))


def _staged(spark: SparkSession, work: str, name: str) -> DataFrame:
    return read_table(spark, child(work, name), _SCHEMAS[name])


def _put(rows: DataFrame, path: str, name: str) -> None:
    """Replace the partitions that ``rows`` name, and no others."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*_PARTITIONS[name]).parquet(path)


def _remaining_rows(spark: SparkSession, root: str, name: str, erased: DataFrame, remaining: DataFrame) -> DataFrame:
    """A keyed table without the rows that only erased events gave.

    Keys of erased events are built again from the other events, since a row
    does not tell all the creations behind it.
    """
    build, keys = _BUILDERS[name]
    touched = erased.select(*keys).distinct()
    rows, merged = ingest.base_and_deltas(spark, root, name)
    last = rows.agg(F.coalesce(F.max("batch_id"), F.lit(merged))).first()[0]
    kept = ingest.with_primary_key(rows, name).join(touched, list(keys), "left_anti")
    again = build(remaining.join(touched, list(keys), "left_semi"))
    return kept.unionByName(again).withColumn("batch_id", F.lit(last).cast("bigint"))


def _stage_all(spark: SparkSession, root: str, keyed_root: str, work: str) -> list[tuple[str, int, int]]:
    """Write what is left of every table under ``work``; returns the rows removed from and left in each."""
    stored, names = ingest.page_creates(spark, root), ingest.erased_users(spark, root)
    erased = stored.join(names, "user_name", "left_semi")
    remaining = stored.join(names, "user_name", "left_anti")
    partitions = _PARTITIONS["page_creates"]
    touched = erased.select(*partitions).distinct()
    # a row without content replaces partitions where nothing else is left
    left = remaining.join(touched, partitions, "left_semi").unionByName(touched, allowMissingColumns=True)
    _stage(left, work, "page_creates")
    removed = erased.count()
    counts = [("page_creates", removed, stored.count() - removed)]
    for name in ingest.KEYED_TABLES:
        _stage(_remaining_rows(spark, keyed_root, name, erased, remaining), work, name)
        after = _staged(spark, work, name).count()
        counts.append((name, ingest.keyed_table(spark, keyed_root, name).count() - after, after))
    return counts


def _put_all(spark: SparkSession, root: str, keyed_root: str, work: str) -> None:
    """Put the staged rows in place of the stored ones."""
    _put(_staged(spark, work, "page_creates"), child(root, "page_creates"), "page_creates")
    for name in ingest.KEYED_TABLES:
        base = ingest.base_path(keyed_root, name)
        for path in (child(keyed_root, name), base):
            batches = read_table(spark, path, _SCHEMAS[name]).select("batch_id").distinct()
            empty = spark.createDataFrame([], _SCHEMAS[name])
            _put(empty.unionByName(batches, allowMissingColumns=True), path, name)
        _put(_staged(spark, work, name), base, name)


def erase_users(spark: SparkSession, names: Iterable[str], root: str, keyed_root: str) -> DataFrame:
    """Erase what the named users created; returns ``table_name``, ``removed`` and ``row_count``.

    ``root`` holds ``page_creates`` and ``keyed_root`` the four keyed tables.
    Names are compared exactly.  A keyed row that another user's creation also
    gives stays.  The names stay barred: later creations under them are not
    stored either.  Quarantined messages are kept as they came.
    """
    work = child(root, "erasures")
    counts = read_table(spark, child(work, "counts"), _COUNTS)
    finished = read_table(spark, child(work, "finished"), "id BIGINT, batch_id BIGINT")
    load = counts.agg(F.coalesce(F.max("batch_id"), F.lit(0))).first()[0]
    is_open = load > 0 and finished.filter(F.col("batch_id") == load).isEmpty()
    if is_open:
        _put_all(spark, root, keyed_root, work)
        write_batch(spark.range(1), child(work, "finished"), load)
    wanted = spark.createDataFrame([(name,) for name in names], "user_name STRING").distinct()
    new = not wanted.join(ingest.erased_users(spark, root), "user_name", "left_anti").isEmpty()
    if new or not is_open:
        load += 1
        for folder in {root, keyed_root}:
            write_batch(wanted, child(folder, "erased_users"), load)
        write_batch(spark.createDataFrame(_stage_all(spark, root, keyed_root, work), _COUNTS.rsplit(",", 1)[0]), child(work, "counts"), load)
        _put_all(spark, root, keyed_root, work)
        write_batch(spark.range(1), child(work, "finished"), load)
    for name, schema in _SCHEMAS.items():
        _stage(spark.createDataFrame([], schema), work, name)
    return read_table(spark, child(work, "counts"), _COUNTS).filter(F.col("batch_id") == load).drop("batch_id")
