-- uris_by_key
SELECT DISTINCT 'domains_and_articles' AS table_name, uri FROM feed_events WHERE domain = 'commons.mediastore.example'
UNION ALL
SELECT DISTINCT 'user_pages', uri FROM feed_events WHERE user_id = 4242
UNION ALL
SELECT DISTINCT 'page_uris', uri FROM feed_events WHERE page_id = 1000005
