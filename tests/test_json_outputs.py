"""JSON reports, exported documents and request answers against brute force."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from pagestream.plans import feed, reports
from pagestream.sources import tables

from tests import brute


def _events(spark, data_dir):
    return [r.asDict() for r in feed.feed_events(spark, data_dir).collect()]


@pytest.fixture(scope="module")
def medium_events(spark, medium_dir):
    return _events(spark, medium_dir)


def _multiset(rows):
    return sorted(json.dumps(r, sort_keys=True) for r in rows)


def test_hourly_domain_report(spark, medium_dir, medium_events):
    row = reports.hourly_domain_report(spark, medium_dir).collect()[0]
    H = dt.datetime(2024, 3, 8, 12)
    assert row["as_of"] == H
    assert json.loads(row["report"]) == brute.report_docs(medium_events, H)[1]


def test_hourly_report_refresh_and_latest(spark, small_dir):
    events = _events(spark, small_dir)
    stored = reports.hourly_report_refresh(spark, small_dir).collect()
    hours = {r["as_of"] for r in stored}
    first, last = dt.datetime(2024, 3, 1, 7), dt.datetime(2024, 3, 15, 7)
    assert hours == {first + i * brute.HOUR for i in range(int((last - first) / brute.HOUR) + 1)}
    assert len(stored) == 3 * len(hours)
    for r in stored:
        if r["as_of"].hour % 5 == 0 or r["as_of"] in (first, last):
            assert json.loads(r["response"]) == brute.report_docs(events, r["as_of"])[r["rid"]], (r["as_of"], r["rid"])
    latest = reports.latest_reports(spark, small_dir).collect()
    assert [r["rid"] for r in latest] == [1, 2, 3]
    expected = brute.report_docs(events, last)
    assert [json.loads(r["response"]) for r in latest] == [expected[1], expected[2], expected[3]]


def test_export_results_json(spark, medium_dir, medium_events):
    got = {r["query_number"]: json.loads(r["body"]) for r in reports.export_results_json(spark, medium_dir).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    params = {
        1: {},
        2: {"user_id": reports.LOOKUP_USER_ID},
        3: {"domain": reports.LOOKUP_DOMAIN},
        4: {"page_id": reports.LOOKUP_PAGE_ID},
        5: {"start": dt.datetime(2024, 3, 5), "end": dt.datetime(2024, 3, 6)},
    }
    for n, p in params.items():
        expected = brute.lookup_rows(medium_events, n, p)
        if n in (1, 5):
            assert _multiset(got[n]["rows"]) == _multiset(expected), n
        else:
            assert got[n]["rows"] == expected, n


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir", "odd_dir"])
def test_answer_lookup_requests(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    events = _events(spark, data_dir)
    arrivals = [r["timestamp"] for r in tables.feed_messages(spark, data_dir).select("timestamp").collect()]
    first_refresh = brute.floor_hour(min(arrivals)) + brute.HOUR
    last_refresh = brute.floor_hour(max(arrivals))
    answers = {r["request_id"]: r for r in reports.answer_lookup_requests(spark, data_dir).collect()}
    reqs = tables.lookup_requests(spark, data_dir).collect()
    assert sorted(answers) == sorted(r["request_id"] for r in reqs)
    invalid = {r["request_id"] for r in reports.invalid_lookup_requests(spark, data_dir).collect()}
    for req in reqs:
        got = answers[req["request_id"]]
        parsed = brute.parse_request(req["body"])
        if parsed is None:
            assert (got["query_number"], got["response"]) == (None, None), req["body"]
            assert req["request_id"] in invalid
            continue
        assert req["request_id"] not in invalid
        n, params = parsed
        assert got["query_number"] == n
        rows = json.loads(got["response"])["rows"]
        seen = [e for e in events if e["arrived"] <= req["sent_at"]]
        if n == 6:
            H = min(brute.floor_hour(req["sent_at"]), last_refresh)
            if H < first_refresh:
                assert rows == []
            else:
                docs = brute.report_docs(events, H, visible=lambda e, H=H: e["arrived"] < H)
                assert [json.loads(t) for t in rows] == [docs[1], docs[2], docs[3]]
            continue
        expected = brute.lookup_rows(seen, n, params)
        if n in (1, 5):
            assert _multiset(rows) == _multiset(expected), req["body"]
        else:
            assert rows == expected, req["body"]


def _shuffled_bytes(plan) -> int:
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _shuffled_bytes(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return _shuffled_bytes(plan.plan())
    own = plan.metrics().apply("dataSize").value() if kind == "ShuffleExchangeExec" else 0
    return own + sum(_shuffled_bytes(plan.children().apply(i)) for i in range(plan.children().size()))
