-- ingest_feed_stream
SELECT "partition", "offset", dt, domain, page_id, page_title, uri, user_name, user_id, is_bot, hour_start, CAST(dt AS DATE) AS event_date FROM feed_events
