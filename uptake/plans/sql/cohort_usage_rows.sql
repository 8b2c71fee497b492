WITH x AS (SELECT 1)
SELECT * FROM pay_usage WHERE actor_id IN (SELECT actor_id FROM cohort)
