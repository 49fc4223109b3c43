-- top_users_all_windows
WITH x AS (
  SELECT e.hour_start + r.k * INTERVAL 1 HOUR AS as_of, e.* FROM feed_events e, range(2, 8) r(k)
),
c AS (
  SELECT as_of, user_name, list(user_id ORDER BY dt, "partition", "offset")[1] AS user_id, count(*) AS amount
  FROM x GROUP BY as_of, user_name
)
SELECT as_of, CAST(row_number() OVER (PARTITION BY as_of ORDER BY amount DESC, user_name) AS INTEGER) AS rank, user_name, user_id, amount
FROM c QUALIFY rank <= 20
