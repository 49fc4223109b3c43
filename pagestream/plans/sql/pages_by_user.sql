-- pages_by_user
SELECT DISTINCT uri FROM feed_events WHERE user_id = 4242 ORDER BY uri
