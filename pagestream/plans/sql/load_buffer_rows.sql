-- load_buffer_rows
SELECT dt, domain, page_title, user_name, user_id, is_bot, hour_start FROM buffer_events
