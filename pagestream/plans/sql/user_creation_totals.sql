-- user_creation_totals
SELECT DISTINCT user_id, dt, count(*) OVER (PARTITION BY user_id ORDER BY dt RANGE UNBOUNDED PRECEDING) AS total
FROM feed_user_dates
