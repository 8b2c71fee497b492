WITH cc_legs AS (
    SELECT actor_id, txn_date FROM all_legs
    WHERE account_from_type IN ('TPAP ACCOUNT', 'CREDIT CARD') AND lower(account_from_type) LIKE '%credit%'
      AND actor_id IN (SELECT actor_id FROM cohort)
),
days AS (SELECT DISTINCT actor_id, txn_date FROM cc_legs)
SELECT actor_id, txn_date AS feature_activity_date, 'Pay - TPAP - Rupay CC' AS feature_name,
       min(txn_date) OVER (PARTITION BY actor_id) AS feature_first_activity_date
FROM days
