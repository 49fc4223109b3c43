-- recent_events_buffer
SELECT "partition", "offset", dt, domain, page_id, page_title, uri, user_name, user_id, is_bot, hour_start FROM feed_events
WHERE arrived < TIMESTAMP '2024-03-08 12:00:00' AND hour_start >= TIMESTAMP '2024-03-08 05:00:00'
