"""Readers: the buffer's CSV form and single-file stream sources."""

from __future__ import annotations

import csv
import datetime as dt

from pagestream import schemas
from pagestream.operators import events as ev
from pagestream.sources import tables


def test_buffer_csv_keeps_multiline_titles(spark, tmp_path):
    # Made-up buffer rows; one title spans two lines, one row repeats.
    rows = [
        ("2024-01-01 05:00:00", "en", "Two\nlines, with comma", "Ann", "10", "False", "2024-01-01 05:00:00"),
        ("2024-01-01 05:10:00", "de", 'Say "hi"', "192.0.2.1", "0", "True", "2024-01-01 05:00:00"),
        ("2024-01-01 05:10:00", "de", 'Say "hi"', "192.0.2.1", "0", "True", "2024-01-01 05:00:00"),
        ("n/a", "de", "Bad", "Bob", "7", "False", ""),
    ]
    path = tmp_path / "buffer.csv"
    with open(path, "w", newline="", encoding="utf-8") as f:
        writer = csv.writer(f)
        writer.writerow([c.name for c in schemas.BUFFER_ROW.fields])
        writer.writerows(rows)
    df = tables.buffer_csv(spark, str(path))
    assert df.count() == 4
    valid = ev.buffer_events(df).collect()
    assert sorted(r["page_title"] for r in valid) == sorted(['Say "hi"', 'Say "hi"', "Two\nlines, with comma"])
    assert {r["dt"] for r in valid} == {dt.datetime(2024, 1, 1, 5, 0), dt.datetime(2024, 1, 1, 5, 10)}
    assert [r["page_title"] for r in ev.buffer_rejects(df).collect()] == ["Bad"]


def test_small_inputs_are_spread_over_the_cores(spark, small_dir):
    df = tables.feed_messages(spark, small_dir)
    assert df.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
