-- user_dates_table
SELECT user_id, dt, uri, user_name FROM feed_user_dates
