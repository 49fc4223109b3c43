"""Physical plans: no Python per row, one JSON parse per message, pruned scans."""

from __future__ import annotations

import os

import pytest

from pagestream import session
from pagestream.operators import lookups, reports
from pagestream.plans import feed, history
from pagestream.plans import reports as report_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_decoding_parses_each_message_once(spark, small_dir):
    plan = _plan(feed.decode_feed_messages(spark, small_dir))
    assert plan.count("from_json(") == 1
    assert "Generate explode" in plan


def test_the_reject_reason_reads_the_typed_fields(spark, small_dir):
    plan = _plan(feed.decode_feed_messages(spark, small_dir))
    assert plan.count("RLIKE(variant_get(") == 1


@pytest.mark.parametrize(
    "job",
    [feed.decode_feed_messages, report_jobs.top_users, report_jobs.top_users_all_windows,
     history.daily_domain_counts, report_jobs.user_activity],
)
def test_no_python_in_plans(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_stored_table_prunes_dates_and_pushes_filters(spark, small_dir, tmp_path):
    session.prepare(spark)
    stored = feed.stored_feed_events(spark, small_dir, "plan-test", ["uri", *report_jobs.REPORT_COLUMNS])
    plan = _plan(reports.hourly_domain_counts(stored, "2024-03-08 12:00:00"))
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert "PushedFilters: [IsNotNull(dt), GreaterThanOrEqual(dt" in plan
    lookup = _plan(lookups.pages_by_user(stored, 4242))
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,4242)]" in lookup
    assert "ReadSchema: struct<uri:string,user_id:bigint>" in lookup


def test_top_users_broadcasts_only_the_winners(spark, small_dir):
    plan = _plan(report_jobs.top_users(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "TakeOrderedAndProject" in plan


def test_ranking_every_refresh_limits_before_the_shuffle(spark, small_dir):
    plan = _plan(report_jobs.top_users_all_windows(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    heavy = plan.split("WindowGroupLimit")[-1]
    assert "SortAggregate" not in heavy


def test_users_of_every_refresh_are_added_up_in_many_tasks(spark, small_dir):
    plan = _plan(report_jobs.top_users_all_windows(spark, small_dir))
    assert f", {reports.RANK_TASKS}), REPARTITION_BY_NUM" in plan


def test_stored_reports_rank_all_users_once(spark, small_dir):
    events = feed.feed_events(spark, small_dir)
    plan = _plan(reports.report_snapshots(spark, events, "2024-03-05 00:00:00", "2024-03-05 12:00:00"))
    assert plan.count(f", {reports.RANK_TASKS}), REPARTITION_BY_NUM") == 1


def test_sessions_are_never_broadcast(spark, small_dir):
    sessions = history.user_creation_sessions(spark, small_dir)
    sessions.collect()
    assert "BroadcastExchange" not in _plan(sessions)


def test_work_root_is_the_checkpoint_dir(spark):
    root = session.work_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert session.new_work_dir(spark, "x").startswith(os.path.join(root, "pagestream", "x"))
