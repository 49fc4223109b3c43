-- resume_captured_events
WITH numbered AS (
  SELECT capture_id, line_no, value = '' AS ends_event,
         count(*) FILTER (value = '') OVER (PARTITION BY capture_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS event,
         last_value(CASE WHEN starts_with(value, 'id:') THEN trim(substr(value, 4), ' ' || chr(9)) END IGNORE NULLS)
           OVER (PARTITION BY capture_id ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS id
  FROM feed_captures
),
whole AS (
  SELECT capture_id, min(line_no) FILTER (payload IS NOT NULL) AS line_no, nullif(max(id) FILTER (ends_event), '') AS event_id,
         string_agg(payload, chr(10) ORDER BY line_no) AS payload
  FROM numbered LEFT JOIN capture_payloads USING (capture_id, line_no)
  GROUP BY capture_id, event
  HAVING bool_or(ends_event) AND count(payload) > 0
)
SELECT capture_id, line_no, event_id, payload
FROM whole
QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id, payload ORDER BY capture_id, line_no) = 1
