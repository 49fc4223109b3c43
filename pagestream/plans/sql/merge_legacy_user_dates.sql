-- merge_legacy_user_dates
WITH legacy AS (SELECT DISTINCT CAST(user_id AS BIGINT) AS user_id, timezone('UTC', dt) AS dt, uri, user_name FROM legacy_user_dates)
SELECT coalesce(f.user_id, l.user_id) AS user_id, coalesce(f.dt, l.dt) AS dt, coalesce(f.uri, l.uri) AS uri,
       CASE WHEN f.uri IS NOT NULL THEN f.user_name ELSE l.user_name END AS user_name
FROM legacy l FULL OUTER JOIN feed_user_dates f ON l.user_id = f.user_id AND l.dt = f.dt AND l.uri = f.uri
