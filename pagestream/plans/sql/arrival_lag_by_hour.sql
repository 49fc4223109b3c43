-- arrival_lag_by_hour
SELECT hour_start, count(*) AS events, count(*) FILTER (WHERE arrived >= hour_start + INTERVAL 2 HOUR) AS late,
       max(CAST(floor((epoch_us(arrived) - epoch_us(dt)) / 1000000.0) AS BIGINT)) AS max_delay_seconds FROM feed_events GROUP BY hour_start
