"""Sessions and hourly trends against brute force, and the buffer's CSV form."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from pagestream import schemas, session
from pagestream.operators import history
from pagestream.plans import feed
from pagestream.sources import tables

HOUR = dt.timedelta(hours=1)
DAY = dt.timedelta(days=1)


def _brute_sessions(events):
    users = collections.defaultdict(list)
    for e in events:
        users[e["user_name"]].append(e)
    out = []
    for name, rows in users.items():
        rows.sort(key=lambda e: e["dt"])
        sessions = []
        for e in rows:
            if not sessions or e["dt"] - sessions[-1][-1]["dt"] > dt.timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(e)
        for s in sessions:
            pages, domains = {e["uri"] for e in s}, {e["domain"] for e in s}
            out.append((name, s[0]["dt"], s[-1]["dt"], len(pages), len(domains), any(e["is_bot"] for e in s)))
    return sorted(out)


def _brute_trend(events):
    counts = collections.Counter((e["domain"], e["hour_start"]) for e in events)
    first = min(h for _, h in counts)
    out = []
    for (domain, hour), n in counts.items():
        earlier = sum(counts[(domain, hour - DAY * d)] for d in range(1, 8))
        known = hour - 7 * DAY >= first
        out.append((domain, hour, n, earlier / 7 if known else None, 7 * n > 3 * earlier if known else None))
    return sorted(out, key=lambda r: r[:2])


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir", "odd_dir"])
def test_sessions_and_trends_match_brute_force(spark, request, folder):
    session.prepare(spark)
    rows = feed.feed_events(spark, request.getfixturevalue(folder)).cache()
    events = [r.asDict() for r in rows.collect()]
    assert sorted(map(tuple, history.user_creation_sessions(rows).collect())) == _brute_sessions(events)
    trend = sorted(map(tuple, history.domain_hourly_trend(rows).collect()), key=lambda r: r[:2])
    assert trend == _brute_trend(events)
    rows.unpersist()


def test_a_pause_of_exactly_half_an_hour_continues_the_session(spark):
    # Made-up creations of one user around midnight.
    times = ["23:50:00", "23:59:59", "00:29:59", "01:00:00"]
    day = {"2": dt.datetime(2024, 3, 1), "0": dt.datetime(2024, 3, 2)}
    rows = [
        (day[t[0]] + dt.timedelta(hours=int(t[:2]), minutes=int(t[3:5]), seconds=int(t[6:])), "Ann", f"u{i % 2}", "en", i == 1)
        for i, t in enumerate(times)
    ]
    events = spark.createDataFrame(rows, "dt TIMESTAMP, user_name STRING, uri STRING, domain STRING, is_bot BOOLEAN")
    got = sorted(map(tuple, history.user_creation_sessions(events).collect()))
    assert got == [
        ("Ann", dt.datetime(2024, 3, 1, 23, 50), dt.datetime(2024, 3, 2, 0, 29, 59), 2, 1, True),
        ("Ann", dt.datetime(2024, 3, 2, 1), dt.datetime(2024, 3, 2, 1), 1, 1, False),
    ]


def test_buffer_survives_its_csv_form(spark, odd_dir, tmp_path):
    # Made-up fields with everything that CSV could change.
    texts = [None, "", '""', '"', "\\", "\\N", "a\rb", "a\r\nb", "\n", " a ", "\t", "a,b", 'x\\"y', "#", "﻿q", " ", "a\\"]
    rows = [(t, "d", t, "u", "1", "True", t) for t in texts]
    buffer = spark.createDataFrame(rows, schemas.BUFFER_ROW).unionByName(tables.buffer_rows(spark, odd_dir))
    path = str(tmp_path / "buffer")
    tables.write_buffer_csv(buffer, path)
    restored = tables.buffer_csv(spark, path)
    assert collections.Counter(map(tuple, restored.collect())) == collections.Counter(map(tuple, buffer.collect()))


def test_restored_buffer_loads_like_the_saved_one(spark, medium_dir):
    restored = feed.restore_buffer_from_csv(spark, medium_dir).collect()
    loaded = feed.load_buffer_rows(spark, medium_dir).collect()
    assert collections.Counter(restored) == collections.Counter(loaded)
