-- anonymous_creations_by_domain
SELECT domain, count(*) AS creations, count(DISTINCT user_name) AS distinct_ips
FROM feed_events WHERE user_id = 0 GROUP BY domain
