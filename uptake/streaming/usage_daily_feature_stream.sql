WITH x AS (SELECT 1)
SELECT daily_date, feature, CAST(count(DISTINCT actor_id) AS BIGINT) AS users, CAST(sum(usage_count) AS BIGINT) AS usage
FROM (SELECT DISTINCT actor_id, daily_date, product, feature, usage_count FROM pay_usage)
GROUP BY 1, 2
