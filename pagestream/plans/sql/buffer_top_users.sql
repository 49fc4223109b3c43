-- buffer_top_users
WITH w AS (SELECT * FROM buffer_events WHERE dt >= TIMESTAMP '2024-03-08 05:00:00' AND dt < TIMESTAMP '2024-03-08 11:00:00'),
top AS (SELECT user_name, count(*) AS amount FROM w GROUP BY user_name ORDER BY amount DESC, user_name LIMIT 20)
SELECT TIMESTAMP '2024-03-08 05:00:00' AS time_start, TIMESTAMP '2024-03-08 11:00:00' AS time_end, w.user_name,
       list(w.user_id ORDER BY w.dt, w.page_title, w.user_id)[1] AS user_id, count(*) AS amount,
       list(w.page_title ORDER BY w.dt, w.page_title, w.user_id) AS titles
FROM w JOIN top ON w.user_name = top.user_name GROUP BY w.user_name
