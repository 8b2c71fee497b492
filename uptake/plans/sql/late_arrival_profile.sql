WITH d AS (SELECT "date", epoch_us(received_at) - epoch_us("timestamp") AS us FROM app_events)
SELECT "date", CAST(count(*) AS BIGINT) AS deliveries, CAST(count(CASE WHEN us > 3600000000 THEN 1 END) AS BIGINT) AS late_1h,
       CAST(count(CASE WHEN us > 86400000000 THEN 1 END) AS BIGINT) AS late_1d, CAST(floor(max(us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY 1
