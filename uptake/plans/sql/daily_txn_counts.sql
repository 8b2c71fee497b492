WITH x AS (SELECT 1)
SELECT actor_id, txn_date, CAST(txn_count AS BIGINT) AS txn_count FROM daily
