-- fan_out_keyed_tables
SELECT 'domains_and_articles' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT domain, uri FROM feed_events)) AS row_count
UNION ALL SELECT 'user_pages', (SELECT count(*) FROM (SELECT DISTINCT user_id, uri FROM feed_events))
UNION ALL SELECT 'page_uris', (SELECT count(*) FROM (SELECT DISTINCT page_id, uri FROM feed_events))
UNION ALL SELECT 'user_dates', (SELECT count(*) FROM feed_user_dates)
