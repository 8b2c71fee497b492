WITH x AS (SELECT 1)
SELECT actor_id, txn_date, CAST(count(DISTINCT transaction_id) AS BIGINT) AS txn_count
FROM savings_legs_all WHERE actor_id IS NOT NULL GROUP BY 1, 2
