"""Backfills, quarantine replays and report corrections against brute force."""

from __future__ import annotations

import json

import pytest

from pagestream import schemas, session
from pagestream.operators import events as ev
from pagestream.plans import feed
from pagestream.sources import tables
from pagestream.streaming import ingest, repair


def _stored(spark, data_dir, root):
    session.prepare(spark)
    ingest.IngestBatch(root)(tables.feed_messages(spark, data_dir), 0)
    return ingest.page_creates(spark, root).count()


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir", "odd_dir"])
def test_backfill_adds_each_missing_event_once(spark, request, folder, tmp_path):
    data_dir, root = request.getfixturevalue(folder), str(tmp_path)
    before = _stored(spark, data_dir, root)
    known = {tuple(r) for r in feed.feed_events(spark, data_dir).select(*schemas.EVENT_FIELDS).collect()}
    captured = ev.capture_events(tables.feed_captures(spark, data_dir))
    expected = {}
    for r in captured.collect():
        event = tuple(r[c] for c in schemas.EVENT_FIELDS)
        if event not in known:
            expected[event] = min(expected.get(event, (r["capture_id"], r["line_no"])), (r["capture_id"], r["line_no"]))
    added = repair.backfill_captures(spark, captured, root).collect()
    assert len(added) == len(expected)
    assert {tuple(r[c] for c in schemas.EVENT_FIELDS): (r["capture_id"], r["line_no"]) for r in added} == expected
    assert ingest.page_creates(spark, root).count() == before + len(added)
    assert repair.backfill_captures(spark, captured, root).count() == 0
    assert ingest.page_creates(spark, root).count() == before + len(added)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_replay_moves_accepted_messages_once(spark, request, folder, tmp_path):
    data_dir, root = request.getfixturevalue(folder), str(tmp_path)
    before = _stored(spark, data_dir, root)
    positions = {(r[0], r[1]) for r in ingest.page_creates(spark, root).select("partition", "offset").collect()}
    quarantined = tables.quarantined_messages(spark, data_dir)
    accepted = {(r[0], r[1]) for r in ev.feed_events(quarantined).select("partition", "offset").collect()}
    everything = {(r[0], r[1]) for r in quarantined.select("partition", "offset").collect()}
    moved = repair.replay_quarantine(spark, quarantined, root).collect()
    assert sorted((r["partition"], r["offset"]) for r in moved) == sorted(accepted - positions)
    left = repair.still_quarantined(spark, quarantined, root)
    assert sorted((r["partition"], r["offset"]) for r in left.collect()) == sorted(everything - accepted)
    assert repair.replay_quarantine(spark, quarantined, root).count() == 0
    assert ingest.page_creates(spark, root).count() == before + len(moved)


def test_later_repairs_keep_what_earlier_ones_did(spark, odd_dir, tmp_path, monkeypatch):
    root = str(tmp_path)
    before = _stored(spark, odd_dir, root)
    quarantined = tables.quarantined_messages(spark, odd_dir).filter("value IS NOT NULL")
    stored = ingest.page_creates(spark, root).select("partition", "offset")
    known = quarantined.join(stored, ["partition", "offset"], "left_semi").select(quarantined.columns)
    # the first replay finds its messages stored and only releases them
    assert repair.replay_quarantine(spark, known, root).isEmpty()
    moved = repair.replay_quarantine(spark, quarantined, root).count()
    left = {tuple(r) for r in repair.still_quarantined(spark, quarantined, root).select("partition", "offset").collect()}
    assert moved and not left & {tuple(r) for r in known.select("partition", "offset").collect()}

    captured = ev.capture_events(tables.feed_captures(spark, odd_dir))
    real = repair.write_batch

    def stop_before_page_creates(rows, path, *rest):
        if path.endswith("page_creates"):
            raise InterruptedError("stopped for the test")
        real(rows, path, *rest)

    monkeypatch.setattr(repair, "write_batch", stop_before_page_creates)
    with pytest.raises(InterruptedError):
        repair.backfill_captures(spark, captured, root)
    monkeypatch.setattr(repair, "write_batch", real)
    added = repair.backfill_captures(spark, captured, root).count()
    assert repair.backfill_captures(spark, captured, root).isEmpty()
    assert added and ingest.page_creates(spark, root).count() == before + moved + added


def _figures(rows):
    out = {}
    for r in rows:
        doc = json.loads(r["response"])
        for entry in doc if r["rid"] == 1 else [doc]:
            for s in entry["statistics"]:
                if r["rid"] == 1:
                    ((name, amount),) = s.items()
                elif r["rid"] == 2:
                    name, amount = s["domain"], s["created_by_bots"]
                else:
                    name, amount = s["user_name"], s["amount"]
                out[(r["as_of"], r["rid"], entry["time_start"], name)] = amount
    return out
