-- ingest_without_redeliveries
WITH copies AS (
  SELECT "partition", "offset", "timestamp",
         lag("timestamp") OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS copy_before
  FROM feed_messages
)
SELECT "partition", "offset", dt, domain, page_id, page_title, uri, user_name, user_id, is_bot, hour_start, CAST(dt AS DATE) AS event_date
FROM feed_events JOIN copies USING ("partition", "offset")
WHERE copy_before IS NULL OR "timestamp" > copy_before + INTERVAL 1 HOUR
