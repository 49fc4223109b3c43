-- domains
SELECT DISTINCT domain FROM feed_events
