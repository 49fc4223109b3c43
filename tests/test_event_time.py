"""The watermarked hourly count: emitted once, late events dropped.

One domain, a one-hour watermark, one file of made-up events per run on one
checkpoint.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pagestream import schemas, session
from pagestream.sources import streams as sources
from pagestream.streaming import event_time

RUNS = [
    (["05:10", "06:30"], {}),
    (["05:20", "07:00"], {5: 2}),
    (["05:40", "07:10"], {}),
    (["10:00"], {6: 1, 7: 2}),
]


def _message(i: int, hhmm: str):
    doc = {
        "meta": {"domain": "en", "dt": f"2024-01-01T{hhmm}:00Z", "uri": f"en/P{i}"},
        "page_id": i,
        "page_title": f"P{i}",
        "performer": {"user_text": "Ann", "user_id": 10, "user_is_bot": False},
    }
    h, m = map(int, hhmm.split(":"))
    return (None, json.dumps(doc).encode(), "t", 0, i, dt.datetime(2024, 1, 1, h, m, 5), 0)


def test_each_hour_once_and_late_events_dropped(spark, tmp_path):
    session.prepare(spark)
    inbox = str(tmp_path / "inbox")
    root = str(tmp_path / "job")
    emitted = {}
    offset = 0
    for run, (times, expected) in enumerate(RUNS):
        rows = []
        for t in times:
            rows.append(_message(offset, t))
            offset += 1
        spark.createDataFrame(rows, schemas.FEED_MESSAGE).coalesce(1).write.parquet(os.path.join(inbox, f"run{run}"))
        stream = sources.feed_file_stream(spark, os.path.join(inbox, "*"))
        out = event_time.run_hourly_counts(spark, stream, root).collect()
        now = {r["time_start"].hour: r["amount"] for r in out}
        new = {h: n for h, n in now.items() if h not in emitted}
        assert new == expected, run
        assert all(now[h] == n for h, n in emitted.items())
        emitted = now
