"""People behind user names: names that one account has carried belong together.

Each site gives out its own user ids, so a site and an id are one local account.
A renamed user leaves several names there, and may be known by any of them on
other sites.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def carried_names(legacy: DataFrame, events: DataFrame) -> DataFrame:
    """``(site, user_id, user_name)`` once each; ``site`` is null where an old row's address names none."""
    address = F.when(F.contains("uri", F.lit("://")), F.expr("split_part(substring(uri, locate('://', uri) + 3), '/', 1)"))
    old = legacy.select(address.alias("site"), F.col("user_id").cast("bigint").alias("user_id"), "user_name")
    new = events.select(F.col("domain").alias("site"), "user_id", "user_name")
    return old.unionByName(new).filter("user_id != 0 AND user_name IS NOT NULL").distinct()


def name_groups(carried: DataFrame, folder: str) -> DataFrame:
    """``(user_name, account)``: every name with the smallest of those that belong with it.

    Only accounts with several names link any.  In each round, a name takes the
    smallest label among its accounts' names, and then that label's own, so
    chains of renames shorten quickly.  Rounds are written to ``folder``, a new
    folder, until no label changes.
    """
    spark = carried.sparkSession
    names = carried.groupBy("site", "user_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1 AND site IS NOT NULL")
    carried.join(names, ["site", "user_id"]).select("site", "user_id", "user_name").write.parquet(os.path.join(folder, "links"))
    links = spark.read.parquet(os.path.join(folder, "links"))
    labels, changed, step = links.select("user_name", F.col("user_name").alias("label")).distinct(), True, 0
    while changed:
        step += 1
        least = links.join(labels, "user_name").groupBy("site", "user_id").agg(F.min("label").alias("label"))
        taken = links.join(least, ["site", "user_id"]).groupBy("user_name").agg(F.min("label").alias("label"))
        of_label = taken.select(F.col("user_name").alias("label"), F.col("label").alias("next"))
        before = labels.select("user_name", F.col("label").alias("before"))
        path = os.path.join(folder, f"round_{step}")
        taken.join(of_label, "label").join(before, "user_name").select("user_name", F.col("next").alias("label"), "before").write.parquet(path)
        labels = spark.read.parquet(path)
        changed = not labels.filter("label != before").isEmpty()
        labels = labels.drop("before")
    every = carried.select("user_name").distinct()
    return every.join(labels, "user_name", "left").select("user_name", F.coalesce("label", "user_name").alias("account"))


def retention(creations: DataFrame, accounts: DataFrame) -> DataFrame:
    """How many of each week's new creators create again, by weeks since their first.

    ``creations`` has ``user_id``, ``user_name`` and ``dt``.  Anonymous users and
    rows without a name don't count; weeks begin on Monday.
    """
    named = creations.filter("user_id != 0 AND user_name IS NOT NULL")
    weeks = named.select("user_name", F.to_date(F.date_trunc("week", "dt")).alias("week")).distinct()
    active = weeks.join(accounts, "user_name").select("account", "week").distinct()
    first = active.groupBy("account").agg(F.min("week").alias("cohort_week"))
    counts = active.join(first, "account").groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active"))
    sizes = counts.filter("week = cohort_week").select("cohort_week", F.col("active").alias("creators"))
    later = F.expr("cast(datediff(week, cohort_week) div 7 AS int)").alias("weeks_later")
    return counts.join(sizes, "cohort_week").select("cohort_week", later, "creators", "active")
