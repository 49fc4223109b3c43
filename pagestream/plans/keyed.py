"""Jobs that build the keyed lookup tables and merge them into stored ones."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestream import session
from pagestream.operators import accounts, keyed
from pagestream.plans.feed import feed_events, stored_feed_events
from pagestream.sources import tables
from pagestream.streaming import lookup_tables


def domains_and_articles_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (domain, uri) pairs over all history."""
    return keyed.domains_and_articles(feed_events(spark, data_dir))


def user_pages_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (user_id, uri) pairs over all history; anonymous users share id 0."""
    return keyed.user_pages(feed_events(spark, data_dir))


def page_uris_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (page_id, uri) pairs over all history."""
    return keyed.page_uris(feed_events(spark, data_dir))


def user_dates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (user_id, dt, uri) with the last-written user name."""
    return keyed.user_dates(feed_events(spark, data_dir)).select("user_id", "dt", "uri", "user_name")


def write_merged_user_dates(legacy: DataFrame, events: DataFrame, path: str) -> DataFrame:
    """Write the merge of ``events`` into ``legacy`` at ``path`` and read it back.

    ``path`` must differ from the legacy table's location: Spark cannot
    overwrite a table it is reading.  Rows are sorted by user id inside each
    file, so lookups by user skip row groups; the files are not partitioned
    by user, because one id (anonymous users share 0) can hold a large share
    of all rows and would end up in a single task.
    """
    merged = keyed.merge_user_dates(legacy, events)
    merged.sortWithinPartitions("user_id", "dt", "uri").write.mode("overwrite").parquet(path)
    return merged.sparkSession.read.parquet(path)


def merge_legacy_user_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's user_dates into the exported earlier store."""
    session.prepare(spark)
    out = os.path.join(session.new_work_dir(spark, "merge_legacy_user_dates"), "user_dates")
    merged = write_merged_user_dates(
        tables.legacy_user_dates(spark, data_dir), feed_events(spark, data_dir), out
    )
    return merged.select("user_id", "dt", "uri", "user_name")


def renamed_user_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored keys whose user name the feed overwrites with another one."""
    session.prepare(spark)
    return keyed.renamed_user_keys(
        tables.legacy_user_dates(spark, data_dir), feed_events(spark, data_dir)
    )


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every redelivered message with the position of the first copy of its value."""
    session.prepare(spark)
    return keyed.redelivered(tables.feed_messages(spark, data_dir))


def _name_groups(spark: SparkSession, data_dir: str, events: DataFrame) -> DataFrame:
    carried = accounts.carried_names(tables.legacy_user_dates(spark, data_dir), events)
    return accounts.name_groups(carried, session.new_work_dir(spark, "name_groups"))


def user_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user name with the account it belongs to, across renames and sites."""
    return _name_groups(spark, data_dir, feed_events(spark, data_dir))


def creator_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each week's new page creators create pages again in later weeks."""
    columns = ["domain", "user_id", "user_name", "dt", "uri", *keyed.FEED_WRITE_ORDER]
    events = stored_feed_events(spark, data_dir, "creator_retention", columns)
    merged = keyed.merge_user_dates(tables.legacy_user_dates(spark, data_dir), events)
    return accounts.retention(merged, _name_groups(spark, data_dir, events))


def uris_by_key(
    spark: SparkSession,
    data_dir: str,
    domain: str = "commons.mediastore.example",
    user_id: int = 4242,
    page_id: int = 1000005,
    loaded_until: str = "2024-03-08",
) -> DataFrame:
    """Page addresses of one domain, one user and one page id, read from the bucketed lookup tables.

    The tables are loaded up to a date, and then brought up to date.
    """
    events = stored_feed_events(spark, data_dir, "uris_by_key", ["domain", "user_id", "page_id", "uri"])
    root = session.new_work_dir(spark, "lookup_tables")
    out = None
    for name, value in (("domains_and_articles", domain), ("user_pages", user_id), ("page_uris", page_id)):
        for load in (events.filter(F.col("event_date") < F.lit(loaded_until).cast("date")), events):
            lookup_tables.add_rows(spark, load, root, name)
        found = lookup_tables.uris_of(spark, root, name, value).select(F.lit(name).alias("table_name"), "uri")
        out = found if out is None else out.unionByName(found)
    return out
