"""Report and lookup jobs over the decoded topic events.

Parameters default to the standard report run: refresh hour
2024-03-08 12:00 UTC, snapshot range 2024-03-01 07:00 to 2024-03-15 07:00,
and the sample lookups the clients send most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestream import session
from pagestream.operators import events as ev
from pagestream.operators import keyed, lookups, reports
from pagestream.operators import requests as lookup_requests
from pagestream.plans.feed import feed_events, stored_feed_events
from pagestream.sources import tables
from pagestream.streaming.batches import read_table
from pagestream.streaming.changes import Changes

AS_OF = "2024-03-08 12:00:00"
FIRST_REFRESH = "2024-03-01 07:00:00"
LAST_REFRESH = "2024-03-15 07:00:00"
PREVIOUS_REFRESH = "2024-03-14 00:00:00"
LOOKUP_USER_ID = 4242
LOOKUP_DOMAIN = "commons.mediastore.example"
LOOKUP_PAGE_ID = 1000005
ACTIVITY_START = "2024-03-05 00:00:00"
ACTIVITY_END = "2024-03-06 00:00:00"

# What the stored reports and the lookups read of an event.
REPORT_COLUMNS = [
    "partition", "offset", "arrived", "dt", "hour_start", "domain", "page_title", "user_name", "user_id", "is_bot"
]
LOOKUP_COLUMNS = ["partition", "offset", "arrived", "dt", "domain", "page_id", "uri", "user_name", "user_id"]

# ----------------------------------------------------------------------------
# Hourly reports at one refresh
# ----------------------------------------------------------------------------


def hourly_domain_counts(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Creations per domain for each of the six full hours before the last hour."""
    return reports.hourly_domain_counts(feed_events(spark, data_dir), as_of)


def hourly_domain_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The six-hour creations-per-domain report as nested JSON."""
    events = feed_events(spark, data_dir)
    hours = reports.refresh_hours(spark, as_of, as_of)
    H = reports.times.utc_hour_literal(as_of)
    counts = reports.hourly_counts_for_range(events, H, H)
    return reports.hourly_report_json(hours, counts).select(
        F.col("as_of"), F.col("response").alias("report")
    )


def bot_domain_counts(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Bot creations per domain over the six full hours before the last hour."""
    return reports.bot_domain_counts(feed_events(spark, data_dir), as_of)


def bot_domain_counts_with_last_hour(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Bot creations per domain over the last seven hours, the latest included."""
    return reports.bot_domain_counts(feed_events(spark, data_dir), as_of, include_last_hour=True)


def top_users(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The 20 most active user names with their titles, six full hours before the last."""
    return reports.top_users(feed_events(spark, data_dir), as_of)


def top_users_with_last_hour(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The 20 most active user names with titles over the last seven hours."""
    return reports.top_users(feed_events(spark, data_dir), as_of, include_last_hour=True)


def recent_events_buffer(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The events a refresh at ``as_of`` reads: arrived before it, recent hours only."""
    kept = reports.recent_events(feed_events(spark, data_dir), as_of)
    return kept.drop("arrived")


# ----------------------------------------------------------------------------
# Every refresh at once, snapshots
# ----------------------------------------------------------------------------


def bot_domain_counts_all_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bot report of every hourly refresh over the whole history."""
    return reports.bot_counts_for_range(feed_events(spark, data_dir))


def top_users_all_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-20 ranking of every hourly refresh over the whole history."""
    return reports.top_users_for_range(feed_events(spark, data_dir))


def write_snapshots(snapshots: DataFrame, path: str) -> None:
    """Store report snapshots partitioned by ``as_of``.

    Dynamic partition overwrite replaces exactly the refresh hours being
    written and leaves every other stored hour alone.
    """
    (
        snapshots.repartition("as_of")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("as_of")
        .parquet(path)
    )


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Stored report snapshots (as_of, rid, response); none if the folder is missing."""
    return read_table(spark, path, "rid INT, response STRING, as_of TIMESTAMP")


def refresh_reports(
    spark: SparkSession, events: DataFrame, path: str, first_as_of: str, last_as_of: str
) -> DataFrame:
    """Recompute the three reports for every refresh hour and store them."""
    write_snapshots(reports.report_snapshots(spark, events, first_as_of, last_as_of), path)
    return read_snapshots(spark, path)


def refresh_changed_reports(spark: SparkSession, events: DataFrame, root: str, first_as_of: str, last_as_of: str) -> DataFrame:
    """Refresh the stored reports that lack or whose hours got new events; returns the rows written.

    ``events`` is a stored event table.  A report is found by the hours it
    covers, and only the dates of those hours are read.  The store lies in
    ``root``/snapshots.  Without new events or hours nothing is written.
    """
    path = os.path.join(root, "snapshots")
    changes = Changes(os.path.join(root, "counted"), F.col("hour_start"))
    changed = changes.find(events)
    ages = F.sequence(F.lit(2), F.lit(reports.WINDOW_HOURS + 1))
    touched = changed.select(F.col("period").cast("timestamp").alias("hour"), F.explode(ages).alias("age")).select(
        (F.col("hour") + F.make_dt_interval(hours=F.col("age"))).alias("as_of")
    )
    hours = reports.refresh_hours(spark, first_as_of, last_as_of)
    missing = hours.join(read_snapshots(spark, path), "as_of", "left_anti")
    wanted = missing.unionByName(hours.join(touched, "as_of", "left_semi")).distinct()
    times_wanted = [row[0] for row in wanted.select(reports.times.as_text(F.col("as_of"))).orderBy("as_of").collect()]
    refreshed = spark.createDataFrame([(t,) for t in times_wanted], "as_of STRING").select(F.col("as_of").cast("timestamp"))
    if times_wanted:
        ends = (F.to_date(F.col("as_of") - reports.times.hours(age)) for age in (reports.WINDOW_HOURS + 1, 2))
        days = refreshed.select(F.explode(F.array(*ends)).alias("day")).distinct().collect()
        needed = events.filter(F.col("event_date").isin([row["day"] for row in days]))
        snapshots = reports.report_snapshots(spark, needed, times_wanted[0], times_wanted[-1])
        write_snapshots(snapshots.join(F.broadcast(refreshed), "as_of", "left_semi"), path)
    if not changed.isEmpty():
        changes.record(changed)
    return read_snapshots(spark, path).join(F.broadcast(refreshed), "as_of", "left_semi").select("as_of", "rid", "response")


def hourly_report_refresh_incremental(
    spark: SparkSession,
    data_dir: str,
    first_as_of: str = FIRST_REFRESH,
    last_as_of: str = LAST_REFRESH,
    refreshed_at: str = PREVIOUS_REFRESH,
) -> DataFrame:
    """Store the reports as a refresh at ``refreshed_at`` left them, then refresh what changed since."""
    session.prepare(spark)
    events = stored_feed_events(spark, data_dir, "hourly_report_refresh_incremental", REPORT_COLUMNS)
    root = session.new_work_dir(spark, "report_store")
    by_then = events.filter(F.col("arrived") < F.to_timestamp(F.lit(refreshed_at)))
    refresh_changed_reports(spark, by_then, root, first_as_of, refreshed_at)
    return refresh_changed_reports(spark, events, root, first_as_of, last_as_of)


def _stored_refreshes(spark: SparkSession, data_dir: str, first_as_of: str, last_as_of: str) -> str:
    """Compute and store the reports of every refresh hour; returns their folder."""
    session.prepare(spark)
    since = reports.times.utc_hour_literal(first_as_of) - reports.times.hours(reports.WINDOW_HOURS + 1)
    until = reports.times.utc_hour_literal(last_as_of)
    events = stored_feed_events(spark, data_dir, "hourly_report_refresh", REPORT_COLUMNS, since, until)
    path = os.path.join(session.new_work_dir(spark, "hourly_report_refresh"), "snapshots")
    refresh_reports(spark, events, path, first_as_of, last_as_of)
    return path


def hourly_report_refresh(
    spark: SparkSession, data_dir: str, first_as_of: str = FIRST_REFRESH, last_as_of: str = LAST_REFRESH
) -> DataFrame:
    """Compute and store the three report documents for every refresh in the range."""
    stored = read_snapshots(spark, _stored_refreshes(spark, data_dir, first_as_of, last_as_of))
    return stored.select("as_of", "rid", "response")


def latest_stored_reports(spark: SparkSession, path: str) -> DataFrame:
    """The reports of the greatest refresh hour stored under ``path``; empty if none is.

    Hours are partitions, so the greatest one is found from the folders and
    only its files are read.
    """
    snapshots = read_snapshots(spark, path)
    latest = snapshots.agg(F.date_format(F.max("as_of"), "yyyy-MM-dd HH:mm:ss")).first()[0]
    return snapshots.filter(F.col("as_of") == F.lit(latest).cast("timestamp")).select("rid", "response").orderBy("rid")


def latest_reports(
    spark: SparkSession, data_dir: str, first_as_of: str = FIRST_REFRESH, last_as_of: str = LAST_REFRESH
) -> DataFrame:
    """The stored reports of the most recent refresh, after refreshing every hour of the range."""
    return latest_stored_reports(spark, _stored_refreshes(spark, data_dir, first_as_of, last_as_of))


# ----------------------------------------------------------------------------
# Ad-hoc lookups
# ----------------------------------------------------------------------------


def domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every domain with page creations."""
    return lookups.domains(feed_events(spark, data_dir))


def pages_by_user(spark: SparkSession, data_dir: str, user_id: int = LOOKUP_USER_ID) -> DataFrame:
    """Distinct URIs created by one user id, ascending."""
    return lookups.pages_by_user(feed_events(spark, data_dir), user_id)


def domain_page_count(spark: SparkSession, data_dir: str, domain: str = LOOKUP_DOMAIN) -> DataFrame:
    """Distinct URIs of one domain; always one row."""
    return lookups.domain_page_count(feed_events(spark, data_dir), domain)


def page_by_id(spark: SparkSession, data_dir: str, page_id: int = LOOKUP_PAGE_ID) -> DataFrame:
    """Distinct URIs carrying one page id on any domain, ascending."""
    return lookups.page_by_id(feed_events(spark, data_dir), page_id)


def user_activity(
    spark: SparkSession, data_dir: str, start: str = ACTIVITY_START, end: str = ACTIVITY_END
) -> DataFrame:
    """Stored creations per user id in a time range, with one user name each."""
    stored = keyed.user_dates(feed_events(spark, data_dir))
    return lookups.user_activity(stored, start, end)


# ----------------------------------------------------------------------------
# Reports over the flat buffer
# ----------------------------------------------------------------------------

BUFFER_ORDER = ("dt", "page_title", "user_id")


def buffer_hourly_domain_counts(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Creations per domain and hour from the buffer, as the hourly report reads it."""
    session.prepare(spark)
    return reports.hourly_domain_counts(ev.buffer_events(tables.buffer_rows(spark, data_dir)), as_of)


def buffer_top_users(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The 20 most active user names with titles from the buffer."""
    session.prepare(spark)
    rows = ev.buffer_events(tables.buffer_rows(spark, data_dir))
    return reports.top_users(rows, as_of, order=BUFFER_ORDER)


# ----------------------------------------------------------------------------
# Exported results and logged client requests
# ----------------------------------------------------------------------------


def lookup_bodies(
    events: DataFrame,
    user_id: int = LOOKUP_USER_ID,
    domain: str = LOOKUP_DOMAIN,
    page_id: int = LOOKUP_PAGE_ID,
    start: str = ACTIVITY_START,
    end: str = ACTIVITY_END,
) -> DataFrame:
    """The five lookups as ``{"rows": [...]}`` JSON documents, one row each.

    A document holds a whole result, so each is assembled by one task; the
    results are lookups (one user, domain or page, or one time range).
    """

    def body(n: int, rows: F.Column) -> F.Column:
        return F.lit(n).cast("int").alias("query_number"), F.to_json(F.struct(rows.alias("rows"))).alias("body")

    q1 = lookups.domains(events).agg(F.collect_list("domain").alias("_r")).select(*body(1, F.col("_r")))
    q2 = lookups.pages_by_user(events, user_id).agg(F.array_sort(F.collect_list("uri")).alias("_r")).select(
        *body(2, F.col("_r"))
    )
    q3 = lookups.domain_page_count(events, domain).select(*body(3, F.array("page_count")))
    q4 = lookups.page_by_id(events, page_id).agg(F.array_sort(F.collect_list("uri")).alias("_r")).select(
        *body(4, F.col("_r"))
    )
    q5 = (
        lookups.user_activity(keyed.user_dates(events), start, end)
        .agg(F.collect_list(F.struct("user_id", "user_name", F.col("page_count").alias("count"))).alias("_r"))
        .select(*body(5, F.col("_r")))
    )
    return q1.unionByName(q2).unionByName(q3).unionByName(q4).unionByName(q5)


def write_json_documents(bodies: DataFrame, path: str) -> None:
    """Write each body as its own JSON document, one folder per query."""
    bodies.repartition("query_number").write.mode("overwrite").partitionBy("query_number").text(path)


def export_results_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five lookups written as JSON documents with a rows envelope."""
    session.prepare(spark)
    events = stored_feed_events(spark, data_dir, "export_results_json", LOOKUP_COLUMNS)
    path = os.path.join(session.new_work_dir(spark, "export_results_json"), "documents")
    write_json_documents(lookup_bodies(events), path)
    stored = spark.read.schema("value STRING, query_number INT").text(path)
    return stored.select("query_number", F.col("value").alias("body"))


def _refresh_range(messages: DataFrame) -> tuple[str | None, str | None]:
    """First and last whole hour a live refresh would have run at."""
    row = messages.agg(
        reports.times.as_text(F.date_trunc("hour", F.min("timestamp")) + reports.times.hours(1)).alias("lo"),
        reports.times.as_text(F.date_trunc("hour", F.max("timestamp"))).alias("hi"),
    ).first()
    return row["lo"], row["hi"]


def answer_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every logged request over the data stored by its send time."""
    session.prepare(spark)
    # An answer can hold tens of MB. Parquet otherwise buffers 100 rows or more before it looks at their size.
    for key, rows in (("parquet.page.size.row.check.min", "1"), ("parquet.page.size.row.check.max", "10")):
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, rows)
    columns = list(dict.fromkeys(REPORT_COLUMNS + LOOKUP_COLUMNS))
    events = stored_feed_events(spark, data_dir, "answer_lookup_requests", columns)
    messages = tables.feed_messages(spark, data_dir)
    requests = tables.lookup_requests(spark, data_dir)
    first, last = _refresh_range(messages)
    snapshots = spark.createDataFrame([], "as_of TIMESTAMP, rid INT, response STRING")
    if first is not None and last is not None and first <= last:
        parsed = lookup_requests.parse_requests(requests).filter(F.col("query_number") == 6)
        lo, hi = reports.times.utc_hour_literal(first), reports.times.utc_hour_literal(last)
        hour = F.date_trunc("hour", "sent_at")
        wanted = parsed.select(F.when(hour >= lo, F.least(hour, hi)).alias("as_of")).agg(
            reports.times.as_text(F.min("as_of")).alias("lo"), reports.times.as_text(F.max("as_of")).alias("hi")
        ).first()
        if wanted["lo"] is not None:
            snapshots = reports.report_snapshots(spark, events, wanted["lo"], wanted["hi"], arrival_cutoff=True)
    return lookup_requests.answer_requests(requests, events, snapshots, first or "1970-01-01 00:00:00", last or "1970-01-01 00:00:00")


def invalid_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged requests that cannot be answered, unchanged."""
    session.prepare(spark)
    return lookup_requests.invalid_requests(tables.lookup_requests(spark, data_dir))
