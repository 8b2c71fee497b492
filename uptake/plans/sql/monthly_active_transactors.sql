WITH x AS (SELECT 1)
SELECT txn_month, CAST(count(DISTINCT actor_id) AS BIGINT) AS active_users,
       CAST(count(DISTINCT (actor_id, transaction_id)) AS BIGINT) AS transactions,
       CAST(count(DISTINCT (actor_id, txn_date)) AS BIGINT) AS active_user_days
FROM details WHERE txn_month IS NOT NULL GROUP BY 1
