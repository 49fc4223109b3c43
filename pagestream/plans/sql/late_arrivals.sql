-- late_arrivals
SELECT "partition", "offset", dt, arrived, domain, CAST(floor((epoch_us(arrived) - epoch_us(dt)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM feed_events WHERE arrived >= hour_start + INTERVAL 2 HOUR
