"""Decoding topic messages, captured lines and buffer rows, edge cases included.

Every event below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from pagestream import schemas, session
from pagestream.operators import events as ev
from pagestream.streaming import publish

GOOD = {
    "$schema": "/x/1.0.0",
    "meta": {"domain": "en.wiki.example", "dt": "2024-01-01T05:00:00Z", "uri": "en/Edge", "id": "x"},
    "page_id": 2,
    "page_title": "Edge",
    "performer": {"user_text": "Ann", "user_id": 10, "user_is_bot": False, "user_groups": ["*"]},
    "comment": "ignored",
    "extra": 1,
}


def _with(path: str, value, base=GOOD):
    doc = json.loads(json.dumps(base))
    node = doc
    keys = path.split(".")
    for k in keys[:-1]:
        node = node[k]
    if value is _DROP:
        del node[keys[-1]]
    else:
        node[keys[-1]] = value
    return json.dumps(doc, ensure_ascii=False)


_DROP = object()

# (label, raw bytes, expected reason or None when accepted)
CASES = [
    ("valid", json.dumps(GOOD).encode(), None),
    ("no user id", _with("performer.user_id", _DROP).encode(), None),
    ("null user id", _with("performer.user_id", None).encode(), None),
    ("fraction", _with("meta.dt", "2024-01-01T05:00:00.123Z").encode(), None),
    ("unicode kept", _with("page_title", "Київ, \"quoted\" & ?").encode(), None),
    ("cut off", json.dumps(GOOD).encode()[:40], "not_json"),
    ("array", b"[1, 2]", "not_json"),
    ("scalar", b'"text"', "not_json"),
    ("empty text", b"", "not_json"),
    ("garbage", b"\x00garbage", "not_json"),
    ("trailing text", json.dumps(GOOD).encode() + b" tail", "not_json"),
    ("two objects", json.dumps(GOOD).encode() * 2, "not_json"),
    ("second object after a blank", json.dumps(GOOD).encode() + b" {}", "not_json"),
    ("tail that ends like an object", json.dumps(GOOD).encode() + b" junk}", "not_json"),
    ("single quotes", str(GOOD).replace("False", "false").encode(), "not_json"),
    ("not a number", _with("extra", float("nan")).encode(), "not_json"),
    ("invalid utf8", json.dumps(GOOD).encode()[:20] + b"\xff\xfe" + json.dumps(GOOD).encode()[20:], "not_text"),
    ("null value", None, "not_text"),
    ("empty object", b"{}", "bad_field"),
    ("no performer", _with("performer", _DROP).encode(), "bad_field"),
    ("no domain", _with("meta.domain", _DROP).encode(), "bad_field"),
    ("numeric domain", _with("meta.domain", 5).encode(), "bad_field"),
    ("page id as text", _with("page_id", "12").encode(), "bad_field"),
    ("page id fraction", _with("page_id", 2.5).encode(), "bad_field"),
    ("page id null", _with("page_id", None).encode(), "bad_field"),
    ("page id too large", json.dumps(GOOD).replace('"page_id": 2', '"page_id": 99999999999999999999').encode(), "bad_field"),
    ("bot as text", _with("performer.user_is_bot", "yes").encode(), "bad_field"),
    ("user id as text", _with("performer.user_id", "10").encode(), "bad_field"),
    ("bad dt text", _with("meta.dt", "yesterday").encode(), "bad_field"),
    ("dt without zone", _with("meta.dt", "2024-01-01T05:00:00").encode(), "bad_field"),
    ("impossible date", _with("meta.dt", "2024-02-30T05:00:00Z").encode(), "bad_field"),
    ("hour 24", _with("meta.dt", "2024-02-29T24:00:00Z").encode(), "bad_field"),
    ("second 60", _with("meta.dt", "2024-02-29T23:59:60Z").encode(), "bad_field"),
    ("year 0", _with("meta.dt", "0000-02-29T05:00:00Z").encode(), "bad_field"),
    ("meta not object", _with("meta", "x").encode(), "bad_field"),
    ("title null", _with("page_title", None).encode(), "bad_field"),
]

# Texts that a lenient parser takes for one object.
STRICT = ["two objects", "second object after a blank", "tail that ends like an object", "single quotes", "not a number"]


@pytest.fixture(scope="module")
def decoded(spark):
    session.prepare(spark)
    rows = [
        (None, raw, "t", 0, i, dt.datetime(2024, 1, 1, 6, 0, i % 60), 0)
        for i, (_, raw, _) in enumerate(CASES)
    ]
    messages = spark.createDataFrame(rows, schemas.FEED_MESSAGE)
    return {r["offset"]: r for r in ev.decode_messages(messages).collect()}


@pytest.mark.parametrize("index", range(len(CASES)), ids=[c[0] for c in CASES])
def test_reject_reason(decoded, index):
    assert decoded[index]["reason"] == CASES[index][2]


def test_accepted_fields(decoded):
    row = decoded[0]
    assert row["dt"] == dt.datetime(2024, 1, 1, 5, 0, 0)
    assert row["hour_start"] == dt.datetime(2024, 1, 1, 5, 0, 0)
    assert (row["domain"], row["uri"], row["page_title"], row["user_name"]) == ("en.wiki.example", "en/Edge", "Edge", "Ann")
    assert (row["page_id"], row["user_id"], row["is_bot"]) == (2, 10, False)
    assert decoded[1]["user_id"] == 0 and decoded[2]["user_id"] == 0
    assert decoded[3]["dt"] == dt.datetime(2024, 1, 1, 5, 0, 0)
    assert decoded[4]["page_title"] == 'Київ, "quoted" & ?'


def test_accepted_and_rejected_partition_the_input(spark, decoded):
    accepted = [o for o, r in decoded.items() if r["reason"] is None]
    rejected = [o for o, r in decoded.items() if r["reason"] is not None]
    assert sorted(accepted + rejected) == list(range(len(CASES)))


LINES = [
    "event: message",
    "id: [{\"partition\":0}]",
    "data: " + json.dumps(GOOD),
    "",
    ":ok",
    "retry: 3000",
    "data:" + json.dumps(GOOD),
    "  data: " + json.dumps(GOOD),
    "   \t ",
    "data: {\"meta\": {\"domain\": \"en",
    "data:\t" + json.dumps(GOOD) + " \t",
    "data: " + json.dumps(GOOD),
]


@pytest.fixture(scope="module")
def capture(spark):
    # A made-up capture of the feed, with the kinds of lines a reconnect leaves.
    rows = [("cap-1", i + 1, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, schemas.CAPTURE_LINE)


def test_sse_payloads(capture):
    got = {r["line_no"]: r["payload"] for r in ev.sse_payloads(capture).collect()}
    assert sorted(got) == [3, 10, 11, 12]
    assert got[3] == json.dumps(GOOD)
    assert got[11] == json.dumps(GOOD)


def test_capture_events_skip_broken_payloads(capture):
    got = sorted(r["line_no"] for r in ev.capture_events(capture).collect())
    assert got == [3, 11, 12]


def test_capture_line_kinds(capture):
    got = {r["kind"]: r["lines"] for r in ev.capture_line_summary(capture).collect()}
    assert got == {"event": 1, "id": 1, "data": 4, "blank": 2, "comment": 1, "other": 3}


BUFFER = [
    ("2024-01-01 05:00:00", "en", "A", "Ann", "10", "False", "2024-01-01 05:00:00"),
    ("2024-01-01 05:00:00.75", "en", "B", "Ann", "10", "True", "x"),
    ("2024-01-01 05:00:00", "en", "Two\nlines", "192.0.2.1", "0", "False", None),
    ("2024-01-01 05:00:00", "en", "A", "Ann", "10", "False", "2024-01-01 05:00:00"),
    ("2024-01-01T05:00:00Z", "en", "C", "Ann", "10", "False", None),
    ("", "en", "C", "Ann", "10", "False", None),
    ("n/a", "en", "C", "Ann", "10", "False", None),
    ("2024-01-01 05:00:00", "en", "C", "Ann", None, "False", None),
    ("2024-01-01 05:00:00", "en", "C", "Ann", "1e3", "False", None),
    ("2024-01-01 05:00:00", "en", "C", "Ann", " 12", "False", None),
    ("2024-01-01 05:00:00", "en", "C", "Ann", "12", "true", None),
    ("2024-01-01 05:00:00", None, "C", "Ann", "12", "True", None),
    (None, None, None, None, None, None, None),
]


def test_buffer_rows_split_into_valid_and_rejected(spark):
    # Made-up buffer rows: valid ones, repeats and every kind of bad field.
    rows = spark.createDataFrame(BUFFER, schemas.BUFFER_ROW)
    valid = ev.buffer_events(rows).collect()
    rejected = ev.buffer_rejects(rows).collect()
    assert len(valid) == 4 and len(rejected) == len(BUFFER) - 4
    assert sorted(r["page_title"] for r in valid) == ["A", "A", "B", "Two\nlines"]
    b = next(r for r in valid if r["page_title"] == "B")
    assert b["dt"] == dt.datetime(2024, 1, 1, 5, 0, 0) and b["is_bot"] is True and b["user_id"] == 10
    def key(r):
        return tuple("" if v is None else "\x00" + v for v in r)

    assert sorted(map(key, map(tuple, rejected))) == sorted(map(key, BUFFER[4:]))
