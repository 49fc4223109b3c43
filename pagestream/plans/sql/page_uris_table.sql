-- page_uris_table
SELECT DISTINCT page_id, uri FROM feed_events
