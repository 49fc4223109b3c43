-- bot_domain_counts_all_windows
SELECT e.hour_start + r.k * INTERVAL 1 HOUR AS as_of, e.domain, count(*) AS created_by_bots
FROM feed_events e, range(2, 8) r(k) WHERE e.is_bot GROUP BY ALL
