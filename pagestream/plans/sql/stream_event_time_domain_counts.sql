-- stream_event_time_domain_counts
-- Run over all landed messages in one batch: nothing is late yet, and every
-- hour whose end lies at least the lateness before the greatest event time
-- is closed and emitted.
SELECT hour_start AS time_start, hour_start + INTERVAL 1 HOUR AS time_end, domain, count(*) AS amount
FROM feed_events, (SELECT max(dt) AS last_dt FROM feed_events) c
WHERE hour_start + INTERVAL 2 HOUR <= c.last_dt
GROUP BY hour_start, domain
