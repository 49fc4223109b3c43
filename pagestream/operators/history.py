"""Whole-history profiles of the event table: volumes, identities, arrivals.

Every function is one or two grouped aggregations.  Distinct counts and
distinct lists are computed in two phases (first distinct (group, value),
then per group), so a hot group -- a busy domain, a bot, anonymous id 0 --
is combined map-side and never ships its raw rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagestream.functions import times


def _n() -> F.Column:
    return F.count(F.lit(1))


def domain_page_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("domain").agg(F.count_distinct("uri").alias("page_count"))


def user_page_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("user_id").agg(F.count_distinct("uri").alias("page_count"))


def page_id_collisions(events: DataFrame) -> DataFrame:
    """Page ids that map to two or more URIs, with the sorted URIs."""
    pairs = events.select("page_id", "uri").distinct()
    return (
        pairs.groupBy("page_id")
        .agg(_n().alias("uri_count"), F.array_sort(F.collect_list("uri")).alias("uris"))
        .filter(F.col("uri_count") >= 2)
    )


def recreated_uris(events: DataFrame) -> DataFrame:
    """URIs created under two or more page ids, with first and last time."""
    pairs = events.groupBy("uri", "page_id").agg(
        F.min("dt").alias("_first"), F.max("dt").alias("_last")
    )
    return (
        pairs.groupBy("uri")
        .agg(
            _n().alias("_ids"),
            F.array_sort(F.collect_list("page_id")).alias("page_ids"),
            F.min("_first").alias("first_dt"),
            F.max("_last").alias("last_dt"),
        )
        .filter(F.col("_ids") >= 2)
        .drop("_ids")
    )


def names_with_several_ids(events: DataFrame) -> DataFrame:
    pairs = events.filter(F.col("user_id") != 0).select("user_name", "user_id").distinct()
    return (
        pairs.groupBy("user_name")
        .agg(_n().alias("_n"), F.array_sort(F.collect_list("user_id")).alias("user_ids"))
        .filter(F.col("_n") >= 2)
        .drop("_n")
    )


def ids_with_several_names(events: DataFrame) -> DataFrame:
    pairs = events.filter(F.col("user_id") != 0).select("user_id", "user_name").distinct()
    return (
        pairs.groupBy("user_id")
        .agg(_n().alias("_n"), F.array_sort(F.collect_list("user_name")).alias("user_names"))
        .filter(F.col("_n") >= 2)
        .drop("_n")
    )


def anonymous_creations_by_domain(events: DataFrame) -> DataFrame:
    return (
        events.filter(F.col("user_id") == 0)
        .groupBy("domain")
        .agg(_n().alias("creations"), F.count_distinct("user_name").alias("distinct_ips"))
    )


def bot_share_by_domain(events: DataFrame) -> DataFrame:
    grouped = events.groupBy("domain").agg(
        _n().alias("creations"),
        F.count(F.when(F.col("is_bot"), F.lit(1))).alias("bot_creations"),
    )
    return grouped.withColumn(
        "bot_share", F.col("bot_creations").cast("double") / F.col("creations").cast("double")
    )


def daily_domain_counts(events: DataFrame) -> DataFrame:
    return events.groupBy(F.to_date("dt").alias("event_date"), "domain").agg(
        _n().alias("creations"),
        F.count_distinct("uri").alias("pages"),
        F.count_distinct("user_name").alias("users"),
    )


def user_activity_span(events: DataFrame) -> DataFrame:
    return events.groupBy("user_id").agg(
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        _n().alias("creations"),
        F.count_distinct("domain").alias("domains"),
    )


def hourly_active_users(events: DataFrame) -> DataFrame:
    return events.groupBy("hour_start").agg(
        F.count_distinct("user_name").alias("users"),
        F.count_distinct(F.when(F.col("is_bot"), F.col("user_name"))).alias("bots"),
    )


def hourly_domain_counts_all_hours(events: DataFrame) -> DataFrame:
    return events.groupBy("hour_start", "domain").agg(_n().alias("amount"))


# Days whose same hour makes up a domain's usual amount.
TREND_DAYS = 7
# A burst exceeds the usual amount this many times.
BURST_FACTOR = 3


def domain_hourly_trend(events: DataFrame) -> DataFrame:
    """Creations per domain and hour against the same hour of the seven days before.

    ``usual`` is their average, days without creations counting as 0; it and
    ``is_burst`` are null while the history is shorter than seven days.  The
    window only sees counts: one row per day for a domain and hour of the day.
    """
    counts = hourly_domain_counts_all_hours(events)
    same_hour = (
        Window.partitionBy("domain", F.hour("hour_start"))
        .orderBy(F.unix_date(F.to_date("hour_start")))
        .rangeBetween(-TREND_DAYS, -1)
    )
    earlier = F.coalesce(F.sum("amount").over(same_hour), F.lit(0))
    begin = events.agg(F.min("hour_start")).scalar()
    known = F.col("hour_start") - F.make_dt_interval(days=F.lit(TREND_DAYS)) >= begin
    return counts.withColumn("_earlier", earlier).select(
        "domain",
        "hour_start",
        "amount",
        F.when(known, F.col("_earlier") / F.lit(TREND_DAYS)).alias("usual"),
        F.when(known, F.col("amount") * TREND_DAYS > F.col("_earlier") * BURST_FACTOR).alias("is_burst"),
    )


# A longer pause than this ends a user's session.
SESSION_GAP_SECONDS = 30 * 60


def user_creation_sessions(events: DataFrame) -> DataFrame:
    """Each user name's creations, grouped into sessions without a pause over 30 minutes.

    Rows within one half hour of the clock always share a session, so users
    are first reduced to one row per half hour; only those are put in order.
    A bot that makes a third of all pages thus orders at most 48 rows a day.
    There are nearly as many sessions as creations, so the joins never broadcast them.
    """
    slot = F.floor(F.unix_seconds("dt") / SESSION_GAP_SECONDS).alias("slot")
    rows = events.select("user_name", slot, "dt", "uri", "domain", "is_bot")
    slots = rows.groupBy("user_name", "slot").agg(
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"), F.max("is_bot").alias("is_bot")
    )
    in_order = Window.partitionBy("user_name").orderBy("slot")
    pause = F.unix_seconds("first_dt") - F.unix_seconds(F.lag("last_dt").over(in_order))
    starts = slots.withColumn(
        "_start", F.when(pause.isNull() | (pause > SESSION_GAP_SECONDS), F.col("first_dt"))
    ).withColumn("session_start", F.last("_start", ignorenulls=True).over(in_order))
    pages = rows.select("user_name", "slot", "uri", "domain").distinct()
    breadth = (
        pages.join(starts.select("user_name", "slot", "session_start").hint("merge"), ["user_name", "slot"])
        .groupBy("user_name", "session_start")
        .agg(F.count_distinct("uri").alias("pages"), F.count_distinct("domain").alias("domains"))
    )
    sessions = starts.groupBy("user_name", "session_start").agg(
        F.max("last_dt").alias("session_end"), F.max("is_bot").alias("is_bot")
    )
    return sessions.join(breadth.hint("merge"), ["user_name", "session_start"]).select(
        "user_name", "session_start", "session_end", "pages", "domains", "is_bot"
    )


def _ranked(counts: DataFrame, value: str, key: str, k: int) -> DataFrame:
    """Top ``k`` rows by ``value`` descending, ties by ``key``; adds ``rank``.

    The limit is a per-partition top-k merged once (never a global sort of
    every group); the final ``row_number`` only sees ``k`` rows.
    """
    top = counts.orderBy(F.desc(value), F.asc(key)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc(value), F.asc(key)))
    return top.withColumn("rank", rank.cast("int"))


def top_domains(events: DataFrame, k: int = 10) -> DataFrame:
    counts = events.groupBy("domain").agg(_n().alias("creations"))
    return _ranked(counts, "creations", "domain", k).select("rank", "domain", "creations")


def top_users_all_time(events: DataFrame, k: int = 20, order: tuple[str, ...] = ("dt", "partition", "offset")) -> DataFrame:
    """The ``k`` most active user names with the id of their first row.

    Ranking needs counts only (a hash aggregation over all rows); the first
    row is then found among the winners' rows, selected by a broadcast semi
    join with at most ``k`` names.
    """
    counts = events.groupBy("user_name").agg(_n().alias("amount"))
    top = _ranked(counts, "amount", "user_name", k)
    first = F.struct(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(order)], F.col("user_id").alias("uid"))
    firsts = (
        events.join(F.broadcast(top.select("user_name")), "user_name", "left_semi")
        .groupBy("user_name")
        .agg(F.min(first).alias("_first"))
    )
    return top.join(F.broadcast(firsts), "user_name").select(
        "rank", "user_name", F.col("_first")["uid"].alias("user_id"), "amount"
    )


# ----------------------------------------------------------------------------
# Arrival delays
# ----------------------------------------------------------------------------

# An hour's streaming counts close two hours after the hour starts.
CLOSE_AFTER_HOURS = 2


def _is_late() -> F.Column:
    return F.col("arrived") >= F.col("hour_start") + times.hours(CLOSE_AFTER_HOURS)


def late_arrivals(events: DataFrame) -> DataFrame:
    """Events whose message arrived after their hour closed for streaming."""
    return events.filter(_is_late()).select(
        "partition",
        "offset",
        "dt",
        "arrived",
        "domain",
        times.seconds_between(F.col("dt"), F.col("arrived")).alias("delay_seconds"),
    )


def arrival_lag_by_hour(events: DataFrame) -> DataFrame:
    return events.groupBy("hour_start").agg(
        _n().alias("events"),
        F.count(F.when(_is_late(), F.lit(1))).alias("late"),
        F.max(times.seconds_between(F.col("dt"), F.col("arrived"))).alias("max_delay_seconds"),
    )


# ----------------------------------------------------------------------------
# Approximate answers with stated error
# ----------------------------------------------------------------------------

# Sketches keep 2^14 registers: a relative standard error of 0.8%, and nearly
# exact counts for groups of a few thousand values.
SKETCH_BITS = 14
# Quantile sketch accuracy: rank error about 1/10000 of the input.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(events: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Distinct ``value`` per ``group``, from sketches that each task builds and the shuffle merges."""
    sketch = F.hll_sketch_agg(value, F.lit(SKETCH_BITS))
    return events.groupBy(group).agg(F.hll_sketch_estimate(sketch).cast("double").alias(name))


def approx_distinct_pages_per_domain(events: DataFrame) -> DataFrame:
    return distinct_estimate(events, "domain", "uri", "pages_estimate")


def approx_distinct_users_per_hour(events: DataFrame) -> DataFrame:
    return distinct_estimate(events, "hour_start", "user_name", "users_estimate")


def approx_heavy_hitter_users(events: DataFrame, share: float = 0.01) -> DataFrame:
    """User names making at least ``share`` of all creations.

    Per-name counts come from a map-side-combined aggregation, so their
    estimate is exact; the total is one scalar sub-query over the same rows.
    """
    total = events.agg(_n()).scalar()
    counts = events.groupBy("user_name").agg(_n().alias("_c"))
    return counts.filter(F.col("_c") >= F.lit(share) * total).select(
        "user_name", F.col("_c").cast("double").alias("estimated_count")
    )


QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_user_creation_quantiles(events: DataFrame, quantiles: tuple[float, ...] = QUANTILES) -> DataFrame:
    """Quantiles of creations per user name from a bounded-size sketch."""
    counts = events.groupBy("user_name").agg(_n().alias("_c"))
    sketch = counts.agg(
        F.percentile_approx("_c", list(quantiles), QUANTILE_ACCURACY).alias("_q")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("p"), F.col("_q").alias("c"))
    return sketch.select(F.inline(pairs)).select(
        F.col("p").cast("double").alias("p"), F.col("c").cast("bigint").alias("creations")
    )
