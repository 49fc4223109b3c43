-- user_page_counts
SELECT user_id, count(DISTINCT uri) AS page_count FROM feed_events GROUP BY user_id
