-- union_event_sources
SELECT 'topic' AS source, dt, domain, page_id, page_title, uri, user_name, user_id, is_bot, hour_start FROM feed_events
UNION ALL SELECT 'capture', dt, domain, page_id, page_title, uri, user_name, user_id, is_bot, hour_start FROM capture_events
UNION ALL SELECT 'buffer', dt, domain, CAST(NULL AS BIGINT), page_title, CAST(NULL AS VARCHAR), user_name, user_id, is_bot, hour_start FROM buffer_events
