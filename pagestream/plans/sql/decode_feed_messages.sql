-- decode_feed_messages
SELECT "partition", "offset", dt, domain, page_id, page_title, uri, user_name, user_id, is_bot, hour_start FROM feed_events
