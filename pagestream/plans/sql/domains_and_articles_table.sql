-- domains_and_articles_table
SELECT DISTINCT domain, uri FROM feed_events
