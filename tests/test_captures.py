"""Captured lines as whole events, and compared with the topic, over any batches."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from pagestream import session
from pagestream.operators import captured
from pagestream.plans import streams
from pagestream.sources import tables
from pagestream.streaming import captures

# lines made up for the test
LINES = {
    "a": ["id: 1", "data: x", "data:y", "data:\tz ", "", "data: no id of its own", "", " ", "data: two", " ", "id:", "data: three", "", "", "id: 9", ":ok", "", "data: open"],
    "b": ["data: before any id", "", "id: 1", "data: x", "data: z", "", "id: 1", "data: other", "", "id:7\t", "data: seven", ""],
}
EVENTS = {
    ("a", 2, "1", "x\nz"), ("a", 6, "1", "no id of its own"), ("a", 9, None, "two\nthree"),
    ("b", 1, None, "before any id"), ("b", 8, "1", "other"), ("b", 11, "7", "seven"),
}


def test_events_that_span_batches_are_joined_once(spark, tmp_path, monkeypatch):
    session.prepare(spark)
    monkeypatch.setattr(captured, "CHUNK_LINES", 3)
    rows = [(name, number, line) for name, lines in LINES.items() for number, line in enumerate(lines, 1)]
    # the second capture is read first, so its repeated event is stored before the original
    rows.sort(key=lambda r: (r[0] != "b", r[1]))
    for number, first in enumerate(range(0, len(rows), 11)):
        batch = spark.createDataFrame(rows[first : first + 11], captures.LINES_SCHEMA).coalesce(1)
        for _ in range(2 if number == 1 else 1):
            captures.CapturedEventsBatch(str(tmp_path))(batch, number)
    found = captures.captured_events(spark, str(tmp_path)).collect()
    assert len(found) == len(EVENTS) and {tuple(r) for r in found} == EVENTS


def test_alerts_do_not_depend_on_which_stream_is_ahead(spark, small_dir, tmp_path):
    session.prepare(spark)
    messages, lines = tables.feed_messages(spark, small_dir), tables.feed_captures(spark, small_dir)
    partitions = streams.topic_partitions(spark, small_dir)
    early = F.pmod(F.xxhash64("capture_id"), F.lit(2)) == 0
    parts = [
        (messages.limit(0), lines.filter(early)),
        (messages.filter(F.col("partition") == partitions[0]), lines.limit(0)),
        (messages.filter(F.col("partition") != partitions[0]), lines.filter(early)),
        (messages.limit(0), lines.filter(~early)),
    ]
    for number, part in enumerate(parts):
        captures.UnpublishedBatch(str(tmp_path), partitions)(captures.both_streams(*part), number)
    handler = captures.UnpublishedBatch(str(tmp_path), partitions)
    handler.end(spark)
    found = Counter(map(tuple, captures.unpublished_events(spark, str(tmp_path)).collect()))
    assert found == Counter(map(tuple, streams.unpublished_capture_alerts(spark, small_dir).collect()))
    # what still waits is not due yet
    last = messages.agg(F.max("timestamp")).first()[0]
    assert handler.waiting.rows(spark).filter(F.col("dt") < F.lit(last) - F.expr("INTERVAL 1 HOUR")).isEmpty()
