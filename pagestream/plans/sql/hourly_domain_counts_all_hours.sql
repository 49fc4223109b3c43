-- hourly_domain_counts_all_hours
SELECT hour_start, domain, count(*) AS amount FROM feed_events GROUP BY hour_start, domain
