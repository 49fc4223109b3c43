-- decode_capture_events
SELECT capture_id, line_no, dt, domain, page_id, page_title, uri, user_name, user_id, is_bot, hour_start FROM capture_events
