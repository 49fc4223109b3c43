-- domain_page_count
SELECT count(DISTINCT uri) AS page_count FROM feed_events WHERE domain = 'commons.mediastore.example'
