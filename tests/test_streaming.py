"""Streaming jobs: restart from the checkpoint, replayed batches, stream = batch.

The topic is landed as several files in arrival order; one run reads a few
files per batch, stops, and a second run resumes after more files land.
"""

from __future__ import annotations

import collections
import json
import os

import duckdb
import pyarrow.parquet as pq
import pytest

from pagestream import session
from pagestream.operators import events as ev
from pagestream.plans import duckdb_sql, feed, streams
from pagestream.sources import tables
from pagestream.sources import streams as sources
from pagestream.streaming import ingest, publish

PARTS = 4


@pytest.fixture(scope="module")
def landed(small_dir, tmp_path_factory):
    """The small topic split into arrival-ordered files, oldest first."""
    table = pq.read_table(tables.table_path(small_dir, "feed_messages"))
    table = table.sort_by([("timestamp", "ascending"), ("partition", "ascending"), ("offset", "ascending")])
    folder = tmp_path_factory.mktemp("landed")
    size = -(-table.num_rows // PARTS)
    files = []
    for i in range(PARTS):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
        files.append(path)
    return files


def _stream_over(spark, files, folder):
    os.makedirs(folder, exist_ok=True)
    for path in files:
        target = os.path.join(folder, os.path.basename(path))
        if not os.path.exists(target):
            with open(path, "rb") as src, open(target, "wb") as dst:
                dst.write(src.read())
            stat = os.stat(path)
            os.utime(target, (stat.st_atime, stat.st_mtime))
    return sources.feed_file_stream(spark, folder, max_files_per_trigger=1)


def _run_twice(spark, files, tmp_path, runner):
    """Run over the first half, stop, land the rest, resume; and once straight."""
    inbox = str(tmp_path / "inbox")
    resumed = str(tmp_path / "resumed")
    runner(spark, _stream_over(spark, files[: PARTS // 2], inbox), resumed)
    runner(spark, _stream_over(spark, files, inbox), resumed)
    straight = str(tmp_path / "straight")
    runner(spark, _stream_over(spark, files, str(tmp_path / "inbox2")), straight)
    return resumed, straight


def _duck(small_dir, name):
    con = duckdb.connect()
    for t in ("feed_messages", "feed_captures"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables.table_path(small_dir, t)}')")
    return con.execute(duckdb_sql.query_sql(name)).fetchall()


def _bag(rows):
    return collections.Counter(tuple(r) for r in rows)


def test_ingest_resumes_without_loss_or_repeat(spark, small_dir, landed, tmp_path):
    session.prepare(spark)
    resumed, straight = _run_twice(spark, landed, tmp_path, streams.run_ingest)
    cols = ["partition", "offset", "dt", "domain", "page_id", "page_title", "uri", "user_name", "user_id", "is_bot", "hour_start", "event_date"]
    a = ingest.page_creates(spark, resumed).select(*cols).collect()
    b = ingest.page_creates(spark, straight).select(*cols).collect()
    batch = feed.decode_feed_messages(spark, small_dir).collect()
    assert _bag(a) == _bag(b)
    assert _bag(r[:-1] for r in a) == _bag(batch)
    q = ingest.quarantine(spark, resumed).select("partition", "offset", "value").collect()
    assert _bag(q) == _bag(feed.feed_rejects(spark, small_dir).collect())


def test_ingest_replayed_batch_writes_once(spark, small_dir, tmp_path):
    session.prepare(spark)
    root = str(tmp_path / "replay")
    messages = tables.feed_messages(spark, small_dir)
    handler = ingest.IngestBatch(root)
    handler(messages, 7)
    handler(messages, 7)
    assert ingest.page_creates(spark, root).count() == feed.decode_feed_messages(spark, small_dir).count()


def test_events_and_keyed_tables_share_one_decoding(spark, small_dir, landed, tmp_path, monkeypatch):
    session.prepare(spark)
    decoded, decode = [], ingest.decode_batch
    monkeypatch.setattr(ingest, "decode_batch", lambda messages: decoded.append(1) or decode(messages))
    root, keyed_root = str(tmp_path / "events"), str(tmp_path / "keyed")
    stored = streams.run_ingest_and_fan_out(spark, _stream_over(spark, landed, str(tmp_path / "inbox")), root, keyed_root)
    assert len(decoded) == PARTS
    batch = feed.decode_feed_messages(spark, small_dir)
    assert _bag(stored.select(*batch.columns).collect()) == _bag(batch.collect())
    assert _bag(ingest.quarantine(spark, root).select("partition", "offset", "value").collect()) == _bag(feed.feed_rejects(spark, small_dir).collect())
    assert _bag(ingest.keyed_table_sizes(spark, keyed_root).collect()) == _bag(_duck(small_dir, "fan_out_keyed_tables"))


def test_capture_publishing_skips_broken_payloads_and_replays(spark, small_dir, tmp_path):
    session.prepare(spark)
    root = str(tmp_path / "captures")
    lines = sources.capture_file_stream(spark, tables.table_path(small_dir, "feed_captures"))
    topic = publish.FileTopic(os.path.join(root, "topic"))
    streams.run_capture_publish(spark, lines, topic, root)
    published = spark.read.parquet(topic.path).select("capture_id", "line_no", "value").collect()
    assert _bag(published) == _bag(_duck(small_dir, "capture_to_topic"))
    payloads = ev.sse_payloads(tables.feed_captures(spark, small_dir)).count()
    skipped = publish.skipped_payloads(spark, root).agg({"skipped": "sum"}).collect()[0][0]
    assert skipped + len(published) == payloads
    for row in published:
        assert isinstance(json.loads(row["value"]), dict)
    static = tables.feed_captures(spark, small_dir)
    publish.PublishBatch(topic, root)(static, 0)
    again = spark.read.parquet(topic.path).select("capture_id", "line_no", "value").collect()
    assert _bag(again) == _bag(published)


def test_single_file_table_streams(spark, small_dir):
    stream = sources.feed_file_stream(spark, tables.table_path(small_dir, "feed_messages"))
    assert stream.isStreaming
    assert stream.columns == ["key", "value", "topic", "partition", "offset", "timestamp", "timestamp_type"]


def test_operators_read_the_stored_event_table(spark, medium_dir, tmp_path):
    from pagestream.operators import reports as report_ops

    session.prepare(spark)
    root = str(tmp_path / "ingest")
    ingest.IngestBatch(root)(tables.feed_messages(spark, medium_dir), 0)
    stored = ingest.page_creates(spark, root)
    direct = feed.feed_events(spark, medium_dir)
    for fn in (report_ops.top_users, report_ops.hourly_domain_counts, report_ops.bot_domain_counts):
        a = fn(stored, "2024-03-08 12:00:00").collect()
        b = fn(direct, "2024-03-08 12:00:00").collect()
        assert _bag(map(lambda r: tuple(map(str, r)), a)) == _bag(map(lambda r: tuple(map(str, r)), b)), fn.__name__
