-- bot_domain_counts
SELECT TIMESTAMP '2024-03-08 05:00:00' AS time_start, TIMESTAMP '2024-03-08 11:00:00' AS time_end, domain, count(*) AS created_by_bots
FROM feed_events WHERE is_bot AND dt >= TIMESTAMP '2024-03-08 05:00:00' AND dt < TIMESTAMP '2024-03-08 11:00:00' GROUP BY domain
