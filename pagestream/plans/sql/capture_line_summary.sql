-- capture_line_summary
SELECT capture_id, CASE
    WHEN regexp_matches(value, '^data:[ 	]') THEN 'data'
    WHEN regexp_full_match(value, '[ 	]*') THEN 'blank'
    WHEN starts_with(value, ':') THEN 'comment'
    WHEN starts_with(value, 'event:') THEN 'event'
    WHEN starts_with(value, 'id:') THEN 'id'
    ELSE 'other' END AS kind, count(*) AS lines
FROM feed_captures GROUP BY ALL
