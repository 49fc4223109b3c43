"""Merging the feed's user_dates into the stored ones is an idempotent upsert."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from pagestream import session
from pagestream.plans import feed
from pagestream.sources import tables
from pagestream.streaming import ingest


def _bag(df):
    return collections.Counter(tuple(r) for r in df.select("user_id", "dt", "uri", "user_name").collect())


def _tables(spark, root):
    return {n: collections.Counter(map(tuple, ingest.keyed_table(spark, root, n).collect())) for n in ingest.KEYED_TABLES}


def _compact(spark, root):
    return {
        n: collections.Counter(map(tuple, ingest.compact_keyed_table(spark, root, n).collect()))
        for n in ingest.KEYED_TABLES
    }


def test_compaction_between_batches_and_replays_changes_no_row(spark, small_dir, tmp_path):
    session.prepare(spark)
    messages = tables.feed_messages(spark, small_dir)
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    ingest.FanOutBatch(whole)(messages, 0)
    expected = _tables(spark, whole)
    # The newer half comes first, so that older writes must not win later.
    newer, older = messages.filter("offset % 2 = 1"), messages.filter("offset % 2 = 0")
    batch = ingest.FanOutBatch(parts)
    batch(newer, 0)
    _compact(spark, parts)
    batch(older, 1)
    assert _tables(spark, parts) == expected
    assert _compact(spark, parts) == expected
    batch(newer, 0)
    batch(older, 1)
    assert _tables(spark, parts) == expected
    assert _compact(spark, parts) == expected
    last_base = ingest.read_table(spark, str(tmp_path / "parts/user_dates_base"), "batch_id BIGINT").distinct().collect()
    assert sorted(r[0] for r in last_base) == [0, 1]
    rows, merged = ingest.base_and_deltas(spark, parts, "user_dates")
    files = {r[0] for r in rows.select(F.input_file_name()).distinct().collect()}
    assert merged == 1 and files and all("user_dates_base/" in f for f in files)
