-- ids_with_several_names
SELECT user_id, list_sort(list(DISTINCT user_name)) AS user_names
FROM feed_events WHERE user_id <> 0 GROUP BY user_id HAVING count(DISTINCT user_name) >= 2
