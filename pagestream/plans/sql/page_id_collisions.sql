-- page_id_collisions
SELECT page_id, count(DISTINCT uri) AS uri_count, list_sort(list(DISTINCT uri)) AS uris
FROM feed_events GROUP BY page_id HAVING count(DISTINCT uri) >= 2
