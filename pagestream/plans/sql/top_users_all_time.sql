-- top_users_all_time
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_name) AS INTEGER) AS rank, user_name,
       list(user_id ORDER BY dt, "partition", "offset")[1] AS user_id, count(*) AS amount
FROM feed_events GROUP BY user_name QUALIFY rank <= 20
