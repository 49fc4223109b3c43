"""Stored report snapshots: rewriting refresh hours replaces only their rows."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from pagestream import session
from pagestream.plans import feed
from pagestream.plans import reports as jobs


def test_rewriting_hours_replaces_only_them(spark, small_dir, tmp_path):
    session.prepare(spark)
    events = feed.feed_events(spark, small_dir)
    path = str(tmp_path / "snapshots")
    first = jobs.refresh_reports(spark, events, path, "2024-03-05 00:00:00", "2024-03-05 05:00:00")
    before = {(r["as_of"], r["rid"]): r["response"] for r in first.collect()}
    assert len(before) == 18
    # Rewrite two of the hours from an emptied event table.
    empty = events.filter(F.lit(False))
    after = jobs.refresh_reports(spark, empty, path, "2024-03-05 02:00:00", "2024-03-05 03:00:00")
    rows = {(r["as_of"], r["rid"]): r["response"] for r in after.collect()}
    assert set(rows) == set(before)
    rewritten = {dt.datetime(2024, 3, 5, 2), dt.datetime(2024, 3, 5, 3)}
    for (as_of, rid), response in rows.items():
        if as_of in rewritten:
            doc = json.loads(response)
            if rid == 1:
                assert len(doc) == 6 and all(hour["statistics"] == [] for hour in doc)
            else:
                assert doc["statistics"] == []
        else:
            assert response == before[(as_of, rid)]
    latest = jobs.latest_stored_reports(spark, path).collect()
    assert [r["rid"] for r in latest] == [1, 2, 3]
    assert [r["response"] for r in latest] == [before[(dt.datetime(2024, 3, 5, 5), rid)] for rid in (1, 2, 3)]


def test_latest_reports_come_from_the_store(spark, small_dir, tmp_path):
    session.prepare(spark)
    path = str(tmp_path / "snapshots")
    assert jobs.latest_stored_reports(spark, path).count() == 0
    events = feed.feed_events(spark, small_dir)
    stored = jobs.refresh_reports(spark, events, path, "2024-03-05 00:00:00", "2024-03-05 03:00:00")
    newest = stored.filter("as_of = timestamp'2024-03-05 03:00:00'").orderBy("rid").collect()
    found = jobs.latest_stored_reports(spark, path).collect()
    assert [(r["rid"], r["response"]) for r in found] == [(r["rid"], r["response"]) for r in newest]
