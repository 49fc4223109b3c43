-- user_name_history
WITH last_written AS (
  SELECT domain, user_id, dt, user_name
  FROM feed_events
  WHERE user_id <> 0
  QUALIFY row_number() OVER (PARTITION BY domain, user_id, dt ORDER BY arrived DESC, "partition" DESC, "offset" DESC) = 1
),
begun AS (
  SELECT *
  FROM last_written
  QUALIFY user_name IS DISTINCT FROM lag(user_name) OVER (PARTITION BY domain, user_id ORDER BY dt)
)
SELECT domain, user_id, dt AS valid_from, lead(dt) OVER (PARTITION BY domain, user_id ORDER BY dt) AS valid_to, user_name
FROM begun
