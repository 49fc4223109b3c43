-- names_with_several_ids
SELECT user_name, list_sort(list(DISTINCT user_id)) AS user_ids
FROM feed_events WHERE user_id <> 0 GROUP BY user_name HAVING count(DISTINCT user_id) >= 2
