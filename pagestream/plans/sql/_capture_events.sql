-- Payloads of captured data lines, decoded with the rules of the topic.
capture_payloads AS (
  SELECT capture_id, line_no, trim(substr(value, 6), ' ' || chr(9)) AS payload
  FROM feed_captures WHERE regexp_matches(value, '^data:[ \t]')
),
capture_object AS (
  SELECT *, CASE WHEN is_object THEN txt END AS obj FROM (
    SELECT capture_id, line_no, payload AS txt,
           coalesce(json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT', false) AS is_object
    FROM capture_payloads)
),
capture_typed AS (
  SELECT capture_id, line_no, is_object,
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
  FROM capture_object
),
capture_events AS (
  SELECT capture_id, line_no, dt, domain, page_id, page_title, uri, user_name, user_id, is_bot, date_trunc('hour', dt) AS hour_start
  FROM capture_typed
  WHERE is_object AND dt IS NOT NULL AND domain IS NOT NULL AND uri IS NOT NULL AND page_title IS NOT NULL
    AND user_name IS NOT NULL AND page_id IS NOT NULL AND is_bot IS NOT NULL AND user_id IS NOT NULL
)
