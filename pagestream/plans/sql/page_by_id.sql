-- page_by_id
SELECT DISTINCT uri FROM feed_events WHERE page_id = 1000005 ORDER BY uri
