-- hourly_active_users
SELECT hour_start, count(DISTINCT user_name) AS users, count(DISTINCT user_name) FILTER (WHERE is_bot) AS bots
FROM feed_events GROUP BY hour_start
