-- domain_page_counts
SELECT domain, count(DISTINCT uri) AS page_count FROM feed_events GROUP BY domain
