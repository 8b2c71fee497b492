WITH booked AS (
    SELECT actor_from_id AS actor_id, coalesce(debited_at_ist, server_created_at_ist) AS booked_at, updated_at_ist < TIMESTAMP '2025-07-01' AS early
    FROM pay_transactions
    WHERE transaction_status = 'SUCCESS' AND user_initiated_txn_flag = 1 AND upper(credit_debit) <> 'CREDIT' AND account_from_type = 'SAVINGS'
    UNION ALL
    SELECT actor_to_id, coalesce(credited_at_ist, server_created_at_ist), updated_at_ist < TIMESTAMP '2025-07-01'
    FROM pay_transactions
    WHERE transaction_status = 'SUCCESS' AND user_initiated_txn_flag = 1 AND upper(credit_debit) <> 'DEBIT' AND account_to_type = 'SAVINGS'
),
dated AS (
    SELECT actor_id, CAST(date_trunc('month', booked_at) AS DATE) AS txn_month, coalesce(early, false) AS early FROM booked
    WHERE date_trunc('month', booked_at) BETWEEN DATE '2023-10-01' AND DATE '2025-06-30'
),
-- A ledger row counts in the first build if it was last updated before 1 July 2025.
runs AS (
    SELECT d.txn_month, 1 AS after_run, CAST(early AS INT) AS before_run FROM cohort c JOIN dated d ON d.actor_id = c.actor_id
    UNION ALL
    SELECT NULL, CAST(NOT EXISTS (SELECT 1 FROM dated d WHERE d.actor_id = c.actor_id) AS INT),
           CAST(NOT EXISTS (SELECT 1 FROM dated d WHERE d.actor_id = c.actor_id AND early) AS INT)
    FROM cohort c
)
SELECT txn_month, CAST(sum(before_run) AS BIGINT) AS rows_before, CAST(sum(after_run) AS BIGINT) AS rows_after,
       sum(before_run) <> sum(after_run) AS restated
FROM runs WHERE before_run + after_run > 0
GROUP BY txn_month
