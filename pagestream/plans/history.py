"""Whole-history profile jobs over the decoded topic events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagestream.operators import history
from pagestream.plans.feed import feed_events


def _over_events(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(feed_events(spark, data_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


hourly_domain_counts_all_hours = _over_events(history.hourly_domain_counts_all_hours)
domain_page_counts = _over_events(history.domain_page_counts)
user_page_counts = _over_events(history.user_page_counts)
page_id_collisions = _over_events(history.page_id_collisions)
recreated_uris = _over_events(history.recreated_uris)
names_with_several_ids = _over_events(history.names_with_several_ids)
ids_with_several_names = _over_events(history.ids_with_several_names)
anonymous_creations_by_domain = _over_events(history.anonymous_creations_by_domain)
bot_share_by_domain = _over_events(history.bot_share_by_domain)
daily_domain_counts = _over_events(history.daily_domain_counts)
user_activity_span = _over_events(history.user_activity_span)
hourly_active_users = _over_events(history.hourly_active_users)
domain_hourly_trend = _over_events(history.domain_hourly_trend)
user_creation_sessions = _over_events(history.user_creation_sessions)
top_domains = _over_events(history.top_domains)
top_users_all_time = _over_events(history.top_users_all_time)
late_arrivals = _over_events(history.late_arrivals)
arrival_lag_by_hour = _over_events(history.arrival_lag_by_hour)
approx_distinct_pages_per_domain = _over_events(history.approx_distinct_pages_per_domain)
approx_distinct_users_per_hour = _over_events(history.approx_distinct_users_per_hour)
approx_heavy_hitter_users = _over_events(history.approx_heavy_hitter_users)
approx_user_creation_quantiles = _over_events(history.approx_user_creation_quantiles)
