"""The hourly reports: creations per domain, bot creations, most active users.

A report is computed "as of" an hour ``H`` over the six full hours before
the last hour, ``[H-7h, H-1h)``; the bot and user reports can also include
the last hour, ``[H-7h, H)``.  Single-hour functions take ``as_of`` as UTC
text.  The ``*_for_range`` functions compute the same reports for every
refresh hour of a range in one set-based plan: each hourly aggregate is
fanned out to the six refresh hours whose window holds it, instead of
looping over hours on the Spark driver.

With ``arrival_cutoff`` a refresh at ``H`` only sees events whose message
arrived before ``H`` -- what a live consumer had read when the hour changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagestream.functions import times

WINDOW_HOURS = 6
TOP_K = 20
# Feed events are ordered by event time, then by their place on the topic.
FEED_ORDER = ("dt", "partition", "offset")
# Rows that merely broadcast a bounded list (top-k per refresh) stay below this.
BROADCAST_ROW_LIMIT = 2_000_000
# Tasks that add up the users' counts of all refreshes.
RANK_TASKS = 200


def _bounds(as_of: str, include_last_hour: bool, hours: int = WINDOW_HOURS) -> tuple[Column, Column]:
    H = times.utc_hour_literal(as_of)
    start = H - times.hours(hours + 1)
    end = H if include_last_hour else H - times.hours(1)
    return start, end


def in_time_range(events: DataFrame, start: Column, end: Column, column: str = "dt") -> DataFrame:
    """``start <= column < end``; also prunes ``event_date`` partitions if stored."""
    cond = (F.col(column) >= start) & (F.col(column) < end)
    if "event_date" in events.columns:
        cond = cond & (F.col("event_date") >= F.to_date(start)) & (F.col("event_date") <= F.to_date(end))
    return events.filter(cond)


# ----------------------------------------------------------------------------
# One refresh hour
# ----------------------------------------------------------------------------


def hourly_domain_counts(events: DataFrame, as_of: str, hours: int = WINDOW_HOURS) -> DataFrame:
    """Creations per (hour, domain) for the full hours ``[H-7h, H-1h)``."""
    start, end = _bounds(as_of, False, hours)
    return (
        in_time_range(events, start, end)
        .groupBy("hour_start", "domain")
        .agg(F.count(F.lit(1)).alias("amount"))
        .select(
            F.col("hour_start").alias("time_start"),
            (F.col("hour_start") + times.hours(1)).alias("time_end"),
            "domain",
            "amount",
        )
    )


def bot_domain_counts(events: DataFrame, as_of: str, include_last_hour: bool = False) -> DataFrame:
    """Bot creations per domain over the report window; no zero rows."""
    start, end = _bounds(as_of, include_last_hour)
    return (
        in_time_range(events.filter(F.col("is_bot")), start, end)
        .groupBy("domain")
        .agg(F.count(F.lit(1)).alias("created_by_bots"))
        .select(start.alias("time_start"), end.alias("time_end"), "domain", "created_by_bots")
    )


def _order_struct(order: tuple[str, ...], extra: dict[str, Column]) -> Column:
    keys = [F.col(c).alias(f"_k{i}") for i, c in enumerate(order)]
    return F.struct(*keys, *[v.alias(k) for k, v in extra.items()])


def top_users(
    events: DataFrame,
    as_of: str,
    k: int = TOP_K,
    include_last_hour: bool = False,
    order: tuple[str, ...] = FEED_ORDER,
) -> DataFrame:
    """The ``k`` most active user names of the window, with their titles.

    Names are ranked on counts alone (a top-k over the aggregated counts,
    never a full sort); only the winners' rows are then gathered, through a
    broadcast semi join whose build side holds at most ``k`` names.  Ties go
    to the smaller name.  ``user_id`` is that of the user's first row in
    ``order`` and ``titles`` follow that order, duplicates kept.
    """
    start, end = _bounds(as_of, include_last_hour)
    rows = in_time_range(events, start, end)
    top = (
        rows.groupBy("user_name")
        .agg(F.count(F.lit(1)).alias("amount"))
        .orderBy(F.desc("amount"), F.asc("user_name"))
        .limit(k)
        .select("user_name")
    )
    detail = (
        rows.join(F.broadcast(top), "user_name", "left_semi")
        .groupBy("user_name")
        .agg(
            F.array_sort(
                F.collect_list(
                    _order_struct(order, {"title": F.col("page_title"), "uid": F.col("user_id")})
                )
            ).alias("_rows")
        )
    )
    return detail.select(
        start.alias("time_start"),
        end.alias("time_end"),
        "user_name",
        F.col("_rows")[0]["uid"].alias("user_id"),
        F.size("_rows").cast("bigint").alias("amount"),
        F.transform("_rows", lambda r: r["title"]).alias("titles"),
    ).orderBy(F.desc("amount"), F.asc("user_name")).limit(k)


def recent_events(events: DataFrame, as_of: str) -> DataFrame:
    """The working set a refresh at ``as_of`` reads: arrived before ``H``,
    event hour at or after ``H-7h`` (older hours evicted by range)."""
    H = times.utc_hour_literal(as_of)
    kept = events.filter((F.col("arrived") < H) & (F.col("hour_start") >= H - times.hours(7)))
    if "event_date" in events.columns:
        kept = kept.filter(F.col("event_date") >= F.to_date(H - times.hours(7)))
    return kept


# ----------------------------------------------------------------------------
# Every refresh hour of a range at once
# ----------------------------------------------------------------------------


def _visible_from(arrival_cutoff: bool) -> Column:
    """First refresh hour that sees a row: the hour after its arrival."""
    if arrival_cutoff:
        return F.date_trunc("hour", F.col("arrived")) + times.hours(1)
    return F.lit(None).cast("timestamp")


def _span_rows(events: DataFrame, first: Column | None, last: Column | None) -> DataFrame:
    """Keep rows whose hour can fall in a window of a refresh in [first, last]."""
    if first is None or last is None:
        return events
    return in_time_range(
        events, first - times.hours(WINDOW_HOURS + 1), last - times.hours(1)
    )


def _fan_out(df: DataFrame, first: Column | None, last: Column | None) -> DataFrame:
    """Attach each hourly row to the refresh hours ``H`` whose window holds it.

    Hour ``h`` lies in ``[H-7h, H-1h)`` exactly for ``H`` in ``h+2h .. h+7h``.
    """
    lag = F.explode(F.sequence(F.lit(2), F.lit(WINDOW_HOURS + 1))).alias("_lag")
    out = df.select("*", lag).withColumn(
        "as_of", F.col("hour_start") + F.make_dt_interval(hours=F.col("_lag"))
    )
    cond = F.col("_visible_from").isNull() | (F.col("as_of") >= F.col("_visible_from"))
    if first is not None and last is not None:
        cond = cond & (F.col("as_of") >= first) & (F.col("as_of") <= last)
    return out.filter(cond).drop("_lag", "_visible_from")


def hourly_counts_for_range(
    events: DataFrame,
    first: Column | None = None,
    last: Column | None = None,
    arrival_cutoff: bool = False,
) -> DataFrame:
    """(as_of, hour_start, domain, amount) for every refresh in the range."""
    hourly = (
        _span_rows(events, first, last)
        .groupBy("hour_start", "domain", _visible_from(arrival_cutoff).alias("_visible_from"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        _fan_out(hourly, first, last)
        .groupBy("as_of", "hour_start", "domain")
        .agg(F.sum("_n").alias("amount"))
    )


def bot_counts_for_range(
    events: DataFrame,
    first: Column | None = None,
    last: Column | None = None,
    arrival_cutoff: bool = False,
) -> DataFrame:
    """(as_of, domain, created_by_bots) for every refresh in the range."""
    hourly = (
        _span_rows(events.filter(F.col("is_bot")), first, last)
        .groupBy("hour_start", "domain", _visible_from(arrival_cutoff).alias("_visible_from"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        _fan_out(hourly, first, last)
        .groupBy("as_of", "domain")
        .agg(F.sum("_n").alias("created_by_bots"))
    )


def rank_users_for_range(
    events: DataFrame,
    first: Column | None = None,
    last: Column | None = None,
    k: int = TOP_K,
    arrival_cutoff: bool = False,
) -> DataFrame:
    """(as_of, rank, user_name, amount) for every refresh in the range.

    Counts are combined per hour (a hash aggregation), fanned out to the
    refresh hours and ranked with ``row_number`` per refresh; the
    ``rank <= k`` filter lets Spark cut each partition to its top ``k``
    before the shuffle.  There are six times as many rows after the fan-out, so
    they go straight to a fixed number of tasks: Spark would size the tasks by
    what comes before it.
    """
    hourly = (
        _span_rows(events, first, last)
        .groupBy("hour_start", "user_name", _visible_from(arrival_cutoff).alias("_visible_from"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    spread = _fan_out(hourly, first, last).repartition(RANK_TASKS, "as_of", "user_name")
    per_refresh = spread.groupBy("as_of", "user_name").agg(F.sum("_n").alias("amount"))
    rank = F.row_number().over(
        Window.partitionBy("as_of").orderBy(F.desc("amount"), F.asc("user_name"))
    )
    return (
        per_refresh.withColumn("rank", rank.cast("int"))
        .filter(F.col("rank") <= k)
        .select("as_of", "rank", "user_name", "amount")
    )


def _winner_rows(
    events: DataFrame,
    ranked: DataFrame,
    first: Column | None,
    last: Column | None,
    n_refreshes: int | None,
    arrival_cutoff: bool,
    row: Column,
    k: int,
) -> DataFrame:
    """The ranked users' own rows of every window, tagged with its refresh.

    The ranked list is expanded to the six hours of each window and joined
    to the events on (hour, user name); with a known number of refreshes its
    size is at most ``k * 6 * n_refreshes`` rows, which decides a broadcast
    (otherwise adaptive execution picks the join at run time).
    """
    lag = F.explode(F.sequence(F.lit(2), F.lit(WINDOW_HOURS + 1))).alias("_lag")
    wanted = ranked.select("as_of", "user_name", lag).select(
        "as_of", "user_name", (F.col("as_of") - F.make_dt_interval(hours=F.col("_lag"))).alias("hour_start")
    )
    if n_refreshes is not None:
        wanted = _maybe_broadcast(wanted, k * WINDOW_HOURS * n_refreshes)
    rows = _span_rows(events, first, last).select(
        "hour_start", "user_name", _visible_from(arrival_cutoff).alias("_visible_from"), row.alias("_row")
    )
    return rows.join(wanted, ["hour_start", "user_name"]).filter(
        F.col("_visible_from").isNull() | (F.col("as_of") >= F.col("_visible_from"))
    )


def top_users_for_range(
    events: DataFrame,
    first: Column | None = None,
    last: Column | None = None,
    k: int = TOP_K,
    arrival_cutoff: bool = False,
    order: tuple[str, ...] = FEED_ORDER,
    n_refreshes: int | None = None,
) -> DataFrame:
    """(as_of, rank, user_name, user_id, amount) for every refresh in the range.

    ``user_id`` is that of the user's first row in the window; it is looked
    up for the winners only, so the full pass over the events stays a hash
    aggregation of counts.
    """
    ranked = rank_users_for_range(events, first, last, k, arrival_cutoff)
    first_row = _order_struct(order, {"uid": F.col("user_id")})
    firsts = (
        _winner_rows(events, ranked, first, last, n_refreshes, arrival_cutoff, first_row, k)
        .groupBy("as_of", "user_name")
        .agg(F.min("_row").alias("_first"))
    )
    return ranked.join(firsts, ["as_of", "user_name"]).select(
        "as_of", "rank", "user_name", F.col("_first")["uid"].alias("user_id"), "amount"
    )


def _maybe_broadcast(df: DataFrame, row_bound: int) -> DataFrame:
    """Broadcast only when the row count is bounded by the parameters."""
    return F.broadcast(df) if row_bound <= BROADCAST_ROW_LIMIT else df


def top_user_titles_for_range(
    events: DataFrame,
    ranked: DataFrame,
    first: Column | None,
    last: Column | None,
    n_refreshes: int | None,
    arrival_cutoff: bool = False,
    order: tuple[str, ...] = FEED_ORDER,
    k: int = TOP_K,
) -> DataFrame:
    """(as_of, user_name, user_id, amount, titles) of the ranked users of every refresh.

    Titles follow ``order``; ``user_id`` is that of the first of them and
    ``amount`` their number.
    """
    row = _order_struct(order, {"title": F.col("page_title"), "uid": F.col("user_id")})
    rows = _winner_rows(events, ranked, first, last, n_refreshes, arrival_cutoff, row, k)
    listed = rows.groupBy("as_of", "user_name").agg(F.array_sort(F.collect_list("_row")).alias("_rows"))
    return listed.select(
        "as_of",
        "user_name",
        F.col("_rows")[0]["uid"].alias("user_id"),
        F.size("_rows").cast("bigint").alias("amount"),
        F.transform("_rows", lambda r: r["title"]).alias("titles"),
    )


# ----------------------------------------------------------------------------
# JSON snapshots: rid 1 (hourly domains), 2 (bots), 3 (top users)
# ----------------------------------------------------------------------------


def refresh_hours(spark: SparkSession, first_as_of: str, last_as_of: str) -> DataFrame:
    """One row per refresh hour from ``first_as_of`` to ``last_as_of``."""
    first = times.utc_hour_literal(first_as_of)
    last = times.utc_hour_literal(last_as_of)
    return spark.range(1).select(
        F.explode(F.sequence(first, last, F.make_dt_interval(hours=F.lit(1)))).alias("as_of")
    )


def _window_text(as_of: Column) -> tuple[Column, Column]:
    return times.as_text(as_of - times.hours(7)), times.as_text(as_of - times.hours(1))


def hourly_report_json(hours: DataFrame, counts: DataFrame) -> DataFrame:
    """rid 1: six hour entries per refresh, oldest first, empty hours kept."""
    lag = F.explode(F.sequence(F.lit(WINDOW_HOURS + 1), F.lit(2), F.lit(-1))).alias("_lag")
    spine = hours.select("as_of", lag).select(
        "as_of", (F.col("as_of") - F.make_dt_interval(hours=F.col("_lag"))).alias("hour_start")
    )
    stat = F.when(F.col("domain").isNotNull(), F.struct("domain", "amount"))
    per_hour = (
        spine.join(counts, ["as_of", "hour_start"], "left")
        .groupBy("as_of", "hour_start")
        .agg(F.array_sort(F.collect_list(stat)).alias("_stats"))
        .select(
            "as_of",
            "hour_start",
            F.to_json(
                F.struct(
                    times.as_text(F.col("hour_start")).alias("time_start"),
                    times.as_text(F.col("hour_start") + times.hours(1)).alias("time_end"),
                    F.transform("_stats", lambda s: F.create_map(s["domain"], s["amount"])).alias(
                        "statistics"
                    ),
                )
            ).alias("_entry"),
        )
    )
    entries = F.array_sort(F.collect_list(F.struct("hour_start", "_entry")))
    return per_hour.groupBy("as_of").agg(
        F.concat(F.lit("["), F.array_join(F.transform(entries, lambda e: e["_entry"]), ","), F.lit("]")).alias(
            "response"
        )
    )


def bot_report_json(hours: DataFrame, bots: DataFrame) -> DataFrame:
    """rid 2: bot creations per domain, sorted by domain."""
    stat = F.when(F.col("domain").isNotNull(), F.struct("domain", "created_by_bots"))
    grouped = hours.join(bots, "as_of", "left").groupBy("as_of").agg(
        F.array_sort(F.collect_list(stat)).alias("statistics")
    )
    ts, te = _window_text(F.col("as_of"))
    return grouped.select(
        "as_of",
        F.to_json(F.struct(ts.alias("time_start"), te.alias("time_end"), "statistics")).alias("response"),
    )


def top_users_report_json(hours: DataFrame, titles: DataFrame) -> DataFrame:
    """rid 3: the ranked users with ids, amounts and titles, in rank order.

    The order follows from the amounts, so the ranking, which takes a pass over
    all users, is needed only once, to choose the users.
    """
    stat = F.when(
        F.col("user_name").isNotNull(), F.struct((-F.col("amount")).alias("_order"), "user_name", "user_id", "amount", "titles")
    )
    grouped = hours.join(titles, "as_of", "left").groupBy("as_of").agg(
        F.array_sort(F.collect_list(stat)).alias("_stats")
    )
    ts, te = _window_text(F.col("as_of"))
    statistics = F.transform(
        "_stats",
        lambda s: F.struct(
            s["user_name"].alias("user_name"),
            s["user_id"].alias("user_id"),
            s["amount"].alias("amount"),
            s["titles"].alias("titles"),
        ),
    )
    return grouped.select(
        "as_of",
        F.to_json(F.struct(ts.alias("time_start"), te.alias("time_end"), statistics.alias("statistics"))).alias(
            "response"
        ),
    )


def report_snapshots(
    spark: SparkSession,
    events: DataFrame,
    first_as_of: str,
    last_as_of: str,
    arrival_cutoff: bool = False,
    k: int = TOP_K,
) -> DataFrame:
    """(as_of, rid, response) for every refresh hour in the range.

    rid 1, 2 and 3 are the hourly-domain, bot and top-user reports as JSON.
    """
    hours = refresh_hours(spark, first_as_of, last_as_of)
    first = times.utc_hour_literal(first_as_of)
    last = times.utc_hour_literal(last_as_of)
    n_refreshes = _hours_between(first_as_of, last_as_of) + 1
    counts = hourly_counts_for_range(events, first, last, arrival_cutoff)
    bots = bot_counts_for_range(events, first, last, arrival_cutoff)
    ranked = rank_users_for_range(events, first, last, k, arrival_cutoff)
    titles = top_user_titles_for_range(events, ranked, first, last, n_refreshes, arrival_cutoff, k=k)
    parts = [
        hourly_report_json(hours, counts).withColumn("rid", F.lit(1)),
        bot_report_json(hours, bots).withColumn("rid", F.lit(2)),
        top_users_report_json(hours, titles).withColumn("rid", F.lit(3)),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("as_of", "rid", "response")


def _hours_between(first_as_of: str, last_as_of: str) -> int:
    from datetime import datetime

    fmt = "%Y-%m-%d %H:%M:%S"
    a = datetime.strptime(first_as_of, fmt).replace(minute=0, second=0)
    b = datetime.strptime(last_as_of, fmt).replace(minute=0, second=0)
    return max(0, int((b - a).total_seconds() // 3600))
