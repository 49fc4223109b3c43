-- user_activity_span
SELECT user_id, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS creations, count(DISTINCT domain) AS domains
FROM feed_events GROUP BY user_id
