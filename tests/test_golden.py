"""A hand-made eleven-event history that covers window edges, redeliveries,
shared ids and anonymous users; expected values are worked out by hand.

Every name and page below is made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pagestream import schemas, session
from pagestream.operators import events as sources
from pagestream.operators import history, lookups, reports
from pagestream.plans.reports import BUFFER_ORDER

EVENTS = [
    # offset, time, domain, page_id, title, user name, user id, bot
    (1, "04:59:59", "en", 1, "Old", "Ann", 10, False),
    (2, "05:00:00", "en", 2, "Edge", "Ann", 10, False),
    (3, "05:30:00", "de", 2, "Rand", "BotA", 20, True),
    (4, "06:10:00", "en", 3, "Dup", "BotA", 21, True),
    (5, "06:10:00", "en", 3, "Dup", "BotA", 21, True),
    (6, "08:00:00", "en", 4, "Anon1", "192.0.2.9", 0, False),
    (7, "08:05:00", "de", 5, "Anon2", "192.0.2.1", 0, False),
    (8, "10:15:00", "en", 6, "Edge", "O'Neil", 30, False),
    (9, "10:59:59", "uk", 7, "Київ", "Bob", 10, False),
    (10, "11:00:00", "de", 8, "Gap", "BotA", 20, True),
    (11, "12:00:00", "en", 9, "Now", "Ann", 10, False),
]
AS_OF = "2024-01-01 12:00:00"


def _t(hms: str) -> dt.datetime:
    h, m, s = map(int, hms.split(":"))
    return dt.datetime(2024, 1, 1, h, m, s)


@pytest.fixture(scope="module")
def events(spark):
    session.prepare(spark)
    rows = [
        (0, off, _t(t), d, pid, title, f"{d}/{title}", name, uid, bot, _t(t) + dt.timedelta(seconds=1))
        for off, t, d, pid, title, name, uid, bot in EVENTS
    ]
    df = spark.createDataFrame(
        rows,
        "partition INT, offset BIGINT, dt TIMESTAMP, domain STRING, page_id BIGINT, page_title STRING, "
        "uri STRING, user_name STRING, user_id BIGINT, is_bot BOOLEAN, arrived TIMESTAMP",
    )
    return df.withColumn("hour_start", F.date_trunc("hour", "dt"))


def test_hourly_domain_counts(events):
    got = {(r["time_start"].hour, r["domain"]): r["amount"] for r in reports.hourly_domain_counts(events, AS_OF).collect()}
    assert got == {(5, "de"): 1, (5, "en"): 1, (6, "en"): 2, (8, "de"): 1, (8, "en"): 1, (10, "en"): 1, (10, "uk"): 1}


def test_bot_domain_counts(events):
    got = {r["domain"]: r["created_by_bots"] for r in reports.bot_domain_counts(events, AS_OF).collect()}
    assert got == {"de": 1, "en": 2}
    last = reports.bot_domain_counts(events, AS_OF, include_last_hour=True).collect()
    assert {r["domain"]: r["created_by_bots"] for r in last} == {"de": 2, "en": 2}
    assert {r["time_end"] for r in last} == {_t("12:00:00")}


def test_top_users(events):
    rows = reports.top_users(events, AS_OF).collect()
    assert [(r["user_name"], r["user_id"], r["amount"], r["titles"]) for r in rows] == [
        ("BotA", 20, 3, ["Rand", "Dup", "Dup"]),
        ("192.0.2.1", 0, 1, ["Anon2"]),
        ("192.0.2.9", 0, 1, ["Anon1"]),
        ("Ann", 10, 1, ["Edge"]),
        ("Bob", 10, 1, ["Київ"]),
        ("O'Neil", 30, 1, ["Edge"]),
    ]
    assert {(r["time_start"], r["time_end"]) for r in rows} == {(_t("05:00:00"), _t("11:00:00"))}
    with_last = reports.top_users(events, AS_OF, include_last_hour=True).collect()
    assert (with_last[0]["user_name"], with_last[0]["amount"], with_last[0]["titles"]) == (
        "BotA", 4, ["Rand", "Dup", "Dup", "Gap"])
    assert all(r["amount"] == len(r["titles"]) for r in with_last)


def test_top_users_respects_k(events):
    rows = reports.top_users(events, AS_OF, k=2).collect()
    assert [r["user_name"] for r in rows] == ["BotA", "192.0.2.1"]


def test_lookups(events):
    assert sorted(r[0] for r in lookups.domains(events).collect()) == ["de", "en", "uk"]
    assert [r[0] for r in lookups.pages_by_user(events, 10).collect()] == ["en/Edge", "en/Now", "en/Old", "uk/Київ"]
    assert lookups.domain_page_count(events, "en").collect()[0][0] == 5
    assert lookups.domain_page_count(events, "nowhere").collect()[0][0] == 0
    assert [r[0] for r in lookups.page_by_id(events, 2).collect()] == ["de/Rand", "en/Edge"]
    assert lookups.page_by_id(events, 999).collect() == []


def test_report_json_matches_flat_report(events):
    import json

    hours = reports.refresh_hours(events.sparkSession, AS_OF, AS_OF)
    H = reports.times.utc_hour_literal(AS_OF)
    doc = json.loads(reports.hourly_report_json(hours, reports.hourly_counts_for_range(events, H, H)).collect()[0]["response"])
    assert [e["time_start"] for e in doc] == [f"2024-01-01 {h:02d}:00:00" for h in range(5, 11)]
    assert [e["statistics"] for e in doc] == [
        [{"de": 1}, {"en": 1}], [{"en": 2}], [], [{"de": 1}, {"en": 1}], [], [{"en": 1}, {"uk": 1}]]


def test_snapshots_agree_with_single_refresh(spark, events):
    import json

    snaps = {r["rid"]: json.loads(r["response"]) for r in reports.report_snapshots(spark, events, AS_OF, AS_OF).collect()}
    assert snaps[2] == {"time_start": "2024-01-01 05:00:00", "time_end": "2024-01-01 11:00:00",
                        "statistics": [{"domain": "de", "created_by_bots": 1}, {"domain": "en", "created_by_bots": 2}]}
    flat = reports.top_users(events, AS_OF).collect()
    assert snaps[3]["statistics"] == [
        {"user_name": r["user_name"], "user_id": r["user_id"], "amount": r["amount"], "titles": r["titles"]} for r in flat]


def test_all_windows_agree_with_single_refresh(events):
    H = dt.datetime(2024, 1, 1, 12)
    bots = {r["domain"]: r["created_by_bots"] for r in reports.bot_counts_for_range(events).collect() if r["as_of"] == H}
    assert bots == {"de": 1, "en": 2}
    ranked = [r for r in reports.top_users_for_range(events).collect() if r["as_of"] == H]
    flat = reports.top_users(events, AS_OF).collect()
    assert [(r["rank"], r["user_name"], r["user_id"], r["amount"]) for r in sorted(ranked, key=lambda r: r["rank"])] == [
        (i + 1, r["user_name"], r["user_id"], r["amount"]) for i, r in enumerate(flat)]


def test_identity_profiles(events):
    assert [tuple(r) for r in history.names_with_several_ids(events).collect()] == [("BotA", [20, 21])]
    assert [tuple(r) for r in history.ids_with_several_names(events).collect()] == [(10, ["Ann", "Bob"])]
    assert sorted(tuple(r) for r in history.page_id_collisions(events).collect()) == [(2, 2, ["de/Rand", "en/Edge"])]
    rec = history.recreated_uris(events).collect()
    assert [(r["uri"], r["page_ids"]) for r in rec] == [("en/Edge", [2, 6])]
    anon = {r["domain"]: (r["creations"], r["distinct_ips"]) for r in history.anonymous_creations_by_domain(events).collect()}
    assert anon == {"en": (1, 1), "de": (1, 1)}


def test_rankings(events):
    top = history.top_domains(events, k=2).collect()
    assert [(r["rank"], r["domain"], r["creations"]) for r in top] == [(1, "en", 7), (2, "de", 3)]
    users = history.top_users_all_time(events, k=3).collect()
    assert [(r["rank"], r["user_name"], r["user_id"], r["amount"]) for r in users] == [
        (1, "BotA", 20, 4), (2, "Ann", 10, 3), (3, "192.0.2.1", 0, 1)]


def _rows(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_volumes_by_domain_and_user(events):
    assert _rows(history.domain_page_counts(events), "domain", "page_count") == [("de", 3), ("en", 5), ("uk", 1)]
    assert _rows(history.user_page_counts(events), "user_id", "page_count") == [(0, 2), (10, 4), (20, 2), (21, 1), (30, 1)]
    assert _rows(history.bot_share_by_domain(events), "domain", "creations", "bot_creations", "bot_share") == [
        ("de", 3, 2, 2 / 3), ("en", 7, 2, 2 / 7), ("uk", 1, 0, 0.0)]
    assert _rows(history.daily_domain_counts(events), "event_date", "domain", "creations", "pages", "users") == [
        (dt.date(2024, 1, 1), "de", 3, 3, 2), (dt.date(2024, 1, 1), "en", 7, 5, 4), (dt.date(2024, 1, 1), "uk", 1, 1, 1)]
    assert _rows(history.user_activity_span(events), "user_id", "first_dt", "last_dt", "creations", "domains") == [
        (0, _t("08:00:00"), _t("08:05:00"), 2, 2),
        (10, _t("04:59:59"), _t("12:00:00"), 4, 2),
        (20, _t("05:30:00"), _t("11:00:00"), 2, 1),
        (21, _t("06:10:00"), _t("06:10:00"), 2, 1),
        (30, _t("10:15:00"), _t("10:15:00"), 1, 1),
    ]


def test_volumes_by_hour(events):
    users = {r["hour_start"].hour: (r["users"], r["bots"]) for r in history.hourly_active_users(events).collect()}
    assert users == {4: (1, 0), 5: (2, 1), 6: (1, 1), 8: (2, 0), 10: (2, 0), 11: (1, 1), 12: (1, 0)}
    amounts = {(r["hour_start"].hour, r["domain"]): r["amount"] for r in history.hourly_domain_counts_all_hours(events).collect()}
    assert amounts == {
        (4, "en"): 1, (5, "en"): 1, (5, "de"): 1, (6, "en"): 2, (8, "en"): 1, (8, "de"): 1,
        (10, "en"): 1, (10, "uk"): 1, (11, "de"): 1, (12, "en"): 1}


def test_arrival_delays(events):
    # one of the two events of 06:10 arrives as its hour closes, the other a second earlier
    arrived = F.when(F.col("offset") == 4, F.lit(_t("08:00:00"))).when(F.col("offset") == 5, F.lit(_t("07:59:59")))
    delayed = events.withColumn("arrived", F.coalesce(arrived, F.col("arrived")))
    assert _rows(history.late_arrivals(delayed), "partition", "offset", "dt", "arrived", "domain", "delay_seconds") == [
        (0, 4, _t("06:10:00"), _t("08:00:00"), "en", 6600)]
    lag = {r["hour_start"].hour: (r["events"], r["late"], r["max_delay_seconds"]) for r in history.arrival_lag_by_hour(delayed).collect()}
    assert lag == {4: (1, 0, 1), 5: (2, 0, 1), 6: (2, 1, 6600), 8: (2, 0, 1), 10: (2, 0, 1), 11: (1, 0, 1), 12: (1, 0, 1)}


def test_recent_events_leave_with_their_hour(events):
    assert [o for o, in _rows(reports.recent_events(events, AS_OF), "offset")] == list(range(2, 11))
    # the ninth event arrives at 11:00:00, too late for that refresh
    assert [o for o, in _rows(reports.recent_events(events, "2024-01-01 11:00:00"), "offset")] == list(range(1, 9))


@pytest.fixture(scope="module")
def buffered(spark):
    # Made-up buffer rows: a repeated one, both window edges, and one with a bad user id.
    rows = [
        ("04:59:59", "en", "Early", "Ann", "10", "False"),
        ("05:00:00", "en", "Bread", "Ann", "10", "False"),
        ("05:00:00", "en", "Bread", "Ann", "10", "False"),
        ("05:20:00.5", "en", "Salt", "BotA", "20", "True"),
        ("06:00:00", "en", "Bad", "Ann", "x", "False"),
        ("10:59:59", "de", "Brot", "Ann", "11", "False"),
        ("11:00:00", "de", "Late", "Ann", "10", "False"),
    ]
    return sources.buffer_events(spark.createDataFrame([(f"2024-01-01 {t}", *rest, None) for t, *rest in rows], schemas.BUFFER_ROW))


def test_reports_from_the_buffer(buffered):
    counts = {(r["time_start"].hour, r["domain"]): r["amount"] for r in reports.hourly_domain_counts(buffered, AS_OF).collect()}
    assert counts == {(5, "en"): 3, (10, "de"): 1}
    users = reports.top_users(buffered, AS_OF, order=BUFFER_ORDER).collect()
    assert [(r["user_name"], r["user_id"], r["amount"], r["titles"]) for r in users] == [
        ("Ann", 10, 3, ["Bread", "Bread", "Brot"]), ("BotA", 20, 1, ["Salt"])]


def test_union_keeps_every_row_of_each_source(events, buffered):
    union = sources.union_sources(events, events.filter("offset <= 2"), buffered)
    assert _rows(union.groupBy("source").count(), "source", "count") == [("buffer", 6), ("capture", 2), ("topic", 11)]
    assert _rows(union.filter("page_id is null and uri is null").groupBy("source").count(), "source", "count") == [("buffer", 6)]
    assert _rows(union.filter("source = 'capture'"), "dt", "domain", "page_id", "page_title", "uri", "user_name", "user_id", "is_bot") == [
        (_t("04:59:59"), "en", 1, "Old", "en/Old", "Ann", 10, False), (_t("05:00:00"), "en", 2, "Edge", "en/Edge", "Ann", 10, False)]
