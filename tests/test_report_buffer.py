"""The stream's report buffer stays small, and its ledger accounts for every event."""

from __future__ import annotations

import glob
import os

import pytest

from pagestream import session
from pagestream.operators import events as ev
from pagestream.plans import streams
from pagestream.sources import streams as sources
from pagestream.sources import tables
from tests import brute


def expected_ledger(spark, data_dir):
    events = [(r.arrived, r.hour_start) for r in ev.feed_events(tables.feed_messages(spark, data_dir)).collect()]
    arrivals = [r[0] for r in tables.feed_messages(spark, data_dir).select("timestamp").collect()]
    hour, last = brute.floor_hour(min(arrivals)) + brute.HOUR, brute.floor_hour(max(arrivals))
    out, gone = {}, 0
    while hour <= last:
        seen = [start for arrived, start in events if arrived < hour]
        held = sum(start >= hour - 7 * brute.HOUR for start in seen)
        out[hour] = (held, len(seen) - held - gone)
        gone, hour = len(seen) - held, hour + brute.HOUR
    return out


def ledger(rows):
    found = [(r.as_of, (r.held, r.dropped)) for r in rows.collect()]
    assert len(found) == len(dict(found))
    return dict(found)


@pytest.fixture
def batches(spark, small_dir):
    """The small topic in three batches, in order of arrival."""
    session.prepare(spark)
    messages = tables.feed_messages(spark, small_dir).toPandas().sort_values(["timestamp", "partition", "offset"])
    size = -(-len(messages) // 3)
    schema = tables.feed_messages(spark, small_dir).schema
    return [spark.createDataFrame(messages.iloc[i : i + size], schema) for i in range(0, len(messages), size)]


def stored_rows(spark, root):
    """Rows in all files of the buffer, also in those that no reader looks at."""
    return sum(
        spark.read.schema("dt TIMESTAMP").option("recursiveFileLookup", True).parquet(f"{root}/buffer_{i}").count() for i in (0, 1)
    )


def test_batches_within_one_hour_add_up(spark, small_dir, tmp_path):
    session.prepare(spark)
    hour = "timestamp >= '2024-03-05 10:00:00' AND timestamp < '2024-03-05 11:30:00'"
    messages = tables.feed_messages(spark, small_dir).filter(hour)
    root = str(tmp_path / "root")
    inbox = str(tmp_path / "inbox")
    messages.repartitionByRange(5, "timestamp").write.parquet(inbox)
    for place, file in enumerate(sorted(glob.glob(f"{inbox}/*.parquet"))):
        # files are read in the order in which they were written
        os.utime(file, (1_700_000_000 + place * 10,) * 2)
    found = ledger(streams.run_report_buffer(spark, sources.feed_file_stream(spark, inbox, 1), root, ended=True))
    accepted = ev.feed_events(messages)
    ((hour, (held, dropped)),) = found.items()
    assert held + dropped == accepted.filter(accepted.arrived < hour).count()
