-- reject_reason_counts
SELECT reason, count(*) AS messages FROM feed_classified WHERE reason IS NOT NULL GROUP BY reason
