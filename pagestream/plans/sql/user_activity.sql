-- user_activity
SELECT user_id, list(user_name ORDER BY dt, uri)[1] AS user_name, count(*) AS page_count
FROM feed_user_dates WHERE dt >= TIMESTAMP '2024-03-05 00:00:00' AND dt <= TIMESTAMP '2024-03-06 00:00:00' GROUP BY user_id
