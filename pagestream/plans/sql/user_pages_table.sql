-- user_pages_table
SELECT DISTINCT user_id, uri FROM feed_events
