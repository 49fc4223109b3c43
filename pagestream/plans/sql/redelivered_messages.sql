-- redelivered_messages
WITH m AS (SELECT "partition", "offset", "timestamp" AS ts, value FROM feed_messages WHERE value IS NOT NULL),
r AS (SELECT "partition", "offset",
             first_value("partition") OVER w AS first_partition, first_value("offset") OVER w AS first_offset,
             row_number() OVER w AS rn
      FROM m WINDOW w AS (PARTITION BY value ORDER BY ts, "partition", "offset"))
SELECT "partition", "offset", first_partition, first_offset FROM r WHERE rn > 1
