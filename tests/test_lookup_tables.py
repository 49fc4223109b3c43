"""Bucketed lookup tables: one bucket per lookup, and merges that leave stored rows in place."""

from __future__ import annotations

import pytest

from pagestream import session
from pagestream.streaming import lookup_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    session.prepare(spark)
    root = str(tmp_path_factory.mktemp("lookups"))
    rows = spark.range(2000).selectExpr("id % 300 AS user_id", "concat('https://a.example/', id) AS uri")
    lookup_tables.add_rows(spark, rows, root, "user_pages", 8)
    return root, rows


def test_new_rows_are_added_once(spark, stored):
    root, rows = stored
    more = rows.unionByName(spark.sql("SELECT 7L AS user_id, explode(array('https://a.example/7', 'https://b.example/', 'https://b.example/')) AS uri"))
    for _ in range(2):
        lookup_tables.add_rows(spark, more, root, "user_pages", 8)
    found = [r.uri for r in lookup_tables.uris_of(spark, root, "user_pages", 7, 8).collect()]
    assert found == sorted([f"https://a.example/{i}" for i in range(7, 2000, 300)] + ["https://b.example/"])
    assert lookup_tables.uris_of(spark, root, "user_pages", 5000, 8).isEmpty()
    assert spark.read.parquet(f"{root}/user_pages").count() == 2001


def test_a_lookup_reads_one_bucket(spark, stored):
    # otherwise the plan names the buckets only where a join makes use of them
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    plan = _plan(lookup_tables.uris_of(spark, stored[0], "user_pages", 42, 8))
    spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    assert "SelectedBucketsCount: 1 out of 8" in plan and "EqualTo(user_id,42)" in plan


def test_a_merge_does_not_shuffle_the_table(spark, stored):
    root, rows = stored
    with lookup_tables.joined_by_bucket(spark, 8):
        plan = _plan(lookup_tables.missing_rows(spark, rows, root, "user_pages", 8))
    new, table = plan.split("Range (")[0], plan.split("Range (")[1]
    assert "SortMergeJoin" in new and "Exchange" in new
    assert "Exchange" not in table and "Bucketed: false" not in table, plan
