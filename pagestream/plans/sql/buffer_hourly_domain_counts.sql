-- buffer_hourly_domain_counts
SELECT hour_start AS time_start, hour_start + INTERVAL 1 HOUR AS time_end, domain, count(*) AS amount
FROM buffer_events WHERE hour_start >= TIMESTAMP '2024-03-08 05:00:00' AND hour_start < TIMESTAMP '2024-03-08 11:00:00' GROUP BY hour_start, domain
