WITH amounts AS (
    SELECT actor_id, txn_date, sum(transaction_amount) AS amt
    FROM (SELECT DISTINCT actor_id, txn_date, transaction_id, transaction_amount FROM details WHERE txn_date IS NOT NULL)
    GROUP BY 1, 2
),
pp AS (
    SELECT a.actor_id, a.feature_name,
           coalesce(sum(CASE WHEN t.txn_date - a.feature_first_activity_date BETWEEN -60 AND -30 THEN t.amt END), 0) AS b1,
           coalesce(sum(CASE WHEN t.txn_date - a.feature_first_activity_date BETWEEN 30 AND 60 THEN t.amt END), 0) AS a1
    FROM adoptions a LEFT JOIN amounts t ON t.actor_id = a.actor_id
    GROUP BY a.actor_id, a.feature_name, a.feature_first_activity_date
),
g AS (
    SELECT feature_name, count(DISTINCT actor_id) AS users, count(*) AS n,
           CAST(sum(b1) AS DECIMAL(38, 2)) AS amount_before, CAST(sum(a1) AS DECIMAL(38, 2)) AS amount_after
    FROM pp GROUP BY 1
)
SELECT feature_name, CAST(users AS BIGINT) AS users, amount_before, amount_after,
       sign(amount_before) * ((2 * abs(CAST(amount_before * 100 AS HUGEINT)) + n) // (2 * n)) / CAST(100 AS DOUBLE) AS avg_amount_before_per_user,
       sign(amount_after) * ((2 * abs(CAST(amount_after * 100 AS HUGEINT)) + n) // (2 * n)) / CAST(100 AS DOUBLE) AS avg_amount_after_per_user
FROM g ORDER BY feature_name NULLS FIRST
