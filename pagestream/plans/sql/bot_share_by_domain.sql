-- bot_share_by_domain
SELECT domain, count(*) AS creations, count(*) FILTER (WHERE is_bot) AS bot_creations,
       CAST(count(*) FILTER (WHERE is_bot) AS DOUBLE) / count(*) AS bot_share FROM feed_events GROUP BY domain
