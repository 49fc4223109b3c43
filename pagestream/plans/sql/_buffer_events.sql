-- The all-text buffer, validated and typed.
buffer_typed AS (
  SELECT *,
    CASE WHEN regexp_full_match("time", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')
              AND substr("time", 1, 4) <> '0000'
         THEN try_strptime(substr("time", 1, 19), '%Y-%m-%d %H:%M:%S') END AS t_dt,
    CASE WHEN regexp_full_match(user_id, '[0-9]+') THEN TRY_CAST(user_id AS BIGINT) END AS t_user_id,
    CASE WHEN is_bot = 'True' THEN true WHEN is_bot = 'False' THEN false END AS t_is_bot
  FROM buffer_rows
),
buffer_checked AS (
  SELECT *, coalesce(t_dt IS NOT NULL AND domain IS NOT NULL AND page_title IS NOT NULL AND user_name IS NOT NULL
                     AND t_user_id IS NOT NULL AND t_is_bot IS NOT NULL, false) AS valid
  FROM buffer_typed
),
buffer_events AS (
  SELECT t_dt AS dt, domain, page_title, user_name, t_user_id AS user_id, t_is_bot AS is_bot, date_trunc('hour', t_dt) AS hour_start
  FROM buffer_checked WHERE valid
)
