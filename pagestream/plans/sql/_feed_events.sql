-- Decoded topic messages: typed fields, reject reason, accepted events.
feed_text AS (
  SELECT "partition", "offset", timezone('UTC', "timestamp") AS arrived, value,
         try(decode(value)) AS txt
  FROM feed_messages
),
feed_object AS (
  SELECT *, CASE WHEN is_object THEN txt END AS obj FROM (
    SELECT *, coalesce(txt IS NOT NULL AND json_valid(txt) AND json_type(CASE WHEN json_valid(txt) THEN txt END) = 'OBJECT', false) AS is_object
    FROM feed_text)
),
feed_typed AS (
  SELECT "partition", "offset", arrived, value, txt, is_object,
    CASE WHEN is_object AND json_type(obj, '$.meta.domain') = 'VARCHAR' THEN json_extract_string(obj, '$.meta.domain') END AS domain,
    CASE WHEN is_object AND json_type(obj, '$.meta.uri') = 'VARCHAR' THEN json_extract_string(obj, '$.meta.uri') END AS uri,
    CASE WHEN is_object AND json_type(obj, '$.page_title') = 'VARCHAR' THEN json_extract_string(obj, '$.page_title') END AS page_title,
    CASE WHEN is_object AND json_type(obj, '$.performer.user_text') = 'VARCHAR' THEN json_extract_string(obj, '$.performer.user_text') END AS user_name,
    CASE WHEN is_object AND json_type(obj, '$.page_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(obj, '$.page_id') AS BIGINT) END AS page_id,
    CASE WHEN is_object AND json_type(obj, '$.performer.user_is_bot') = 'BOOLEAN' THEN CAST(json_extract(obj, '$.performer.user_is_bot') AS BOOLEAN) END AS is_bot,
    CASE WHEN NOT is_object THEN NULL
         WHEN json_type(obj, '$.performer.user_id') IS NULL OR json_type(obj, '$.performer.user_id') = 'NULL' THEN CAST(0 AS BIGINT)
         WHEN json_type(obj, '$.performer.user_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(obj, '$.performer.user_id') AS BIGINT) END AS user_id,
    CASE WHEN is_object AND json_type(obj, '$.meta.dt') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(obj, '$.meta.dt'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?Z')
              AND substr(json_extract_string(obj, '$.meta.dt'), 1, 4) <> '0000'
         THEN try_strptime(substr(json_extract_string(obj, '$.meta.dt'), 1, 19), '%Y-%m-%dT%H:%M:%S') END AS dt
  FROM feed_object
),
feed_classified AS (
  SELECT *,
    CASE WHEN txt IS NULL THEN 'not_text'
         WHEN NOT is_object THEN 'not_json'
         WHEN dt IS NULL OR domain IS NULL OR uri IS NULL OR page_title IS NULL OR user_name IS NULL
              OR page_id IS NULL OR is_bot IS NULL OR user_id IS NULL THEN 'bad_field' END AS reason,
    date_trunc('hour', dt) AS hour_start
  FROM feed_typed
),
feed_events AS (
  SELECT "partition", "offset", dt, domain, page_id, page_title, uri, user_name, user_id, is_bot, hour_start, arrived
  FROM feed_classified WHERE reason IS NULL
),
feed_user_dates AS (
  SELECT user_id, dt, uri, user_name FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, dt, uri ORDER BY arrived DESC, "partition" DESC, "offset" DESC) AS rn
    FROM feed_events) WHERE rn = 1
),
feed_clock AS (
  SELECT min(timezone('UTC', "timestamp")) AS first_arrival, max(timezone('UTC', "timestamp")) AS last_arrival FROM feed_messages
)
