-- daily_domain_counts
SELECT CAST(dt AS DATE) AS event_date, domain, count(*) AS creations, count(DISTINCT uri) AS pages,
       count(DISTINCT user_name) AS users FROM feed_events GROUP BY ALL
