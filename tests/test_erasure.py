"""Erasing users: every table equals one built without their events."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from pagestream import session
from pagestream.plans import feed, reports, streams
from pagestream.sources import tables
from pagestream.streaming import erasure, ingest


def _load(spark, data_dir, roots):
    """Two batches of the topic, as the streams store them."""
    messages = tables.feed_messages(spark, data_dir)
    for batch_id in (0, 1):
        part = messages.filter(F.col("offset") % 2 == batch_id)
        ingest.IngestBatch(roots[0])(part, batch_id)
        ingest.FanOutBatch(roots[1])(part, batch_id)


def _rows(df, columns):
    return sorted(map(repr, df.select(*columns).collect()))


def test_reports_are_corrected(spark, small_dir, tmp_path):
    session.prepare(spark)
    roots, store = (str(tmp_path / "events"), str(tmp_path / "keyed")), str(tmp_path / "reports")
    _load(spark, small_dir, roots)
    hours = "2024-03-05 00:00:00", "2024-03-05 12:00:00"
    reports.refresh_changed_reports(spark, ingest.page_creates(spark, roots[0]), store, *hours)
    erasure.erase_users(spark, streams.ERASED_USERS, *roots)
    reports.refresh_changed_reports(spark, ingest.page_creates(spark, roots[0]), store, *hours)
    others = feed.feed_events(spark, small_dir).filter(~F.col("user_name").isin(*streams.ERASED_USERS))
    expected = reports.refresh_reports(spark, others, str(tmp_path / "expected"), *hours)

    def parsed(rows):
        return {(r["as_of"], r["rid"]): json.loads(r["response"]) for r in rows.collect()}

    assert parsed(reports.read_snapshots(spark, store + "/snapshots")) == parsed(expected)
