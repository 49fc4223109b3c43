"""Names joined over renames, and creators followed by week, against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from pagestream.operators import accounts
from pagestream.plans import feed, keyed
from pagestream.sources import tables


def smallest_names(rows):
    """The smallest name reachable from each, over ``(site, user_id, user_name)``."""
    own, held = defaultdict(set), defaultdict(set)
    for site, user, name in rows:
        own[name].add((site, user))
        if site is not None:
            held[site, user].add(name)
    out = {}
    for name in sorted(own):
        reached = [name] if name not in out else []
        while reached:
            if (other := reached.pop()) not in out:
                out[other] = name
                reached += [n for account in own[other] for n in held.get(account, ())]
    return out


def test_chains_of_renames_are_one_account(spark, tmp_path):
    # a chain of sixty names over as many sites, made up for the test, and names apart from it
    rows = [(f"s{i}.example", 5, f"n{(i + k) * 7 % 61:02d}") for i in range(60) for k in (0, 1)]
    rows += [("s1.example", 6, "alone"), (None, 5, "no site"), (None, 5, "none either"), ("x.example", 1, "b"), ("x.example", 1, "a")]
    carried = spark.createDataFrame(rows, "site STRING, user_id BIGINT, user_name STRING")
    found = accounts.name_groups(carried, f"{tmp_path}/groups").collect()
    assert len(found) == 66 and {r.user_name: r.account for r in found} == smallest_names(rows)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_retention_equals_plain_counting(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = []
    for r in tables.legacy_user_dates(spark, data_dir).collect():
        rows.append((r.uri.split("://", 1)[1].split("/")[0] if "://" in r.uri else None, r.user_id, r.user_name))
    rows += [(r.domain, r.user_id, r.user_name) for r in feed.feed_events(spark, data_dir).collect()]
    account = smallest_names({r for r in rows if r[1] != 0 and r[2] is not None})
    assert {r.user_name: r.account for r in keyed.user_accounts(spark, data_dir).collect()} == account

    weeks = defaultdict(set)
    for r in keyed.merge_legacy_user_dates(spark, data_dir).collect():
        if r.user_id != 0 and r.user_name is not None:
            weeks[account[r.user_name]].add(r.dt.date() - dt.timedelta(days=r.dt.weekday()))
    sizes = Counter(min(own) for own in weeks.values())
    active = Counter((min(own), (week - min(own)).days // 7) for own in weeks.values() for week in own)
    expected = {(cohort, later, sizes[cohort], n) for (cohort, later), n in active.items()}
    found = keyed.creator_retention(spark, data_dir).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
