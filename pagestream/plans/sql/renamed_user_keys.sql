-- renamed_user_keys
WITH legacy AS (SELECT DISTINCT CAST(user_id AS BIGINT) AS user_id, timezone('UTC', dt) AS dt, uri, user_name FROM legacy_user_dates)
SELECT l.user_id, l.dt, l.uri, l.user_name AS legacy_name, f.user_name AS feed_name
FROM legacy l JOIN feed_user_dates f ON l.user_id = f.user_id AND l.dt = f.dt AND l.uri = f.uri
WHERE l.user_name IS DISTINCT FROM f.user_name
