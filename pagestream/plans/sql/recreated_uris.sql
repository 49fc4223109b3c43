-- recreated_uris
SELECT uri, list_sort(list(DISTINCT page_id)) AS page_ids, min(dt) AS first_dt, max(dt) AS last_dt
FROM feed_events GROUP BY uri HAVING count(DISTINCT page_id) >= 2
