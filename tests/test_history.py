"""Whole-history profiles: approximate answers within their stated error."""

from __future__ import annotations

import collections
import math

import pytest

from pagestream.operators import history
from pagestream.plans import feed


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir", "large_dir"])
def events(spark, request):
    return feed.feed_events(spark, request.getfixturevalue(request.param)).cache()


def test_distinct_page_estimates_within_five_percent(events):
    exact = {r["domain"]: r["page_count"] for r in history.domain_page_counts(events).collect()}
    approx = {r["domain"]: r["pages_estimate"] for r in history.approx_distinct_pages_per_domain(events).collect()}
    assert set(approx) == set(exact)
    for d, n in exact.items():
        assert abs(approx[d] - n) <= 0.05 * n, d


def test_distinct_user_estimates_within_five_percent(events):
    exact = {r["hour_start"]: r["users"] for r in history.hourly_active_users(events).collect()}
    approx = {r["hour_start"]: r["users_estimate"] for r in history.approx_distinct_users_per_hour(events).collect()}
    assert set(approx) == set(exact)
    for h, n in exact.items():
        assert abs(approx[h] - n) <= 0.05 * n, h


def test_heavy_hitters(events):
    names = [r["user_name"] for r in events.select("user_name").collect()]
    counts = collections.Counter(names)
    total = len(names)
    got = {r["user_name"]: r["estimated_count"] for r in history.approx_heavy_hitter_users(events).collect()}
    for name, c in counts.items():
        if c >= 0.01 * total:
            assert name in got
        if c < 0.009 * total:
            assert name not in got
    for name, estimate in got.items():
        assert abs(estimate - counts[name]) <= 0.001 * total


def test_creation_quantiles_within_rank_error(events):
    counts = sorted(collections.Counter(r["user_name"] for r in events.select("user_name").collect()).values())
    n = len(counts)
    got = {r["p"]: r["creations"] for r in history.approx_user_creation_quantiles(events).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    for p, value in got.items():
        target = math.ceil(p * n)
        positions = [i + 1 for i, c in enumerate(counts) if c == value]
        assert positions and min(abs(i - target) for i in positions) <= 0.01 * n, p


def test_profiles_ignore_input_order(events):
    shuffled = events.orderBy("user_name", "offset").repartition(3)
    for fn in (history.daily_domain_counts, history.user_activity_span, history.recreated_uris):
        a = collections.Counter(tuple(map(str, r)) for r in fn(events).collect())
        b = collections.Counter(tuple(map(str, r)) for r in fn(shuffled).collect())
        assert a == b, fn.__name__


def test_bot_counts_never_exceed_all_counts(events):
    share = history.bot_share_by_domain(events).collect()
    assert all(0 <= r["bot_creations"] <= r["creations"] and 0.0 <= r["bot_share"] <= 1.0 for r in share)
