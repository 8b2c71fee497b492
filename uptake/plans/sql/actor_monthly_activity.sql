WITH x AS (SELECT 1)
SELECT actor_id, txn_month, CAST(count(DISTINCT transaction_id) AS BIGINT) AS txn_count,
       CAST(count(DISTINCT txn_date) AS BIGINT) AS active_days
FROM details WHERE txn_month IS NOT NULL GROUP BY 1, 2
