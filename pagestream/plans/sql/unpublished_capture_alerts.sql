-- unpublished_capture_alerts
SELECT DISTINCT dt, domain, page_id, page_title, uri, user_name, user_id, is_bot
FROM capture_events AS c
WHERE dt + INTERVAL 1 HOUR < (SELECT last_arrival FROM feed_clock)
  AND NOT EXISTS (
    SELECT 1 FROM feed_events AS e
    WHERE e.dt = c.dt AND e.domain = c.domain AND e.page_id = c.page_id AND e.page_title = c.page_title AND e.uri = c.uri
      AND e.user_name = c.user_name AND e.user_id = c.user_id AND e.is_bot = c.is_bot AND e.arrived <= c.dt + INTERVAL 1 HOUR)
