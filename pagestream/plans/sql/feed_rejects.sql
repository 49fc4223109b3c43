-- feed_rejects
SELECT "partition", "offset", value FROM feed_classified WHERE reason IS NOT NULL
