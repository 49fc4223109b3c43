-- top_domains
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, domain) AS INTEGER) AS rank, domain, count(*) AS creations
FROM feed_events GROUP BY domain QUALIFY rank <= 10
