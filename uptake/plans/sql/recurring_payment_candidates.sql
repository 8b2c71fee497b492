WITH payments AS (
    SELECT DISTINCT actor_from_id AS actor_id, actor_to_id AS payee_id, transaction_id, transaction_amount,
           CAST(date_trunc('month', coalesce(debited_at_ist, server_created_at_ist)) AS DATE) AS txn_month
    FROM pay_transactions p
    WHERE transaction_status = 'SUCCESS' AND user_initiated_txn_flag = 1 AND upper(credit_debit) <> 'CREDIT' AND account_from_type = 'SAVINGS'
      AND date_trunc('month', coalesce(debited_at_ist, server_created_at_ist)) BETWEEN DATE '2023-10-01' AND DATE '2025-06-30'
      AND actor_from_id <> actor_to_id AND actor_from_id IN (SELECT actor_id FROM cohort)
      AND NOT EXISTS (SELECT 1 FROM pay_transactions s WHERE s.actor_from_id = p.actor_from_id AND s.actor_to_id = p.actor_to_id
                      AND len(list_filter(s.tags, lambda x: lower(x) LIKE '%standing%')) > 0)
),
months AS (SELECT DISTINCT actor_id, payee_id, txn_month FROM payments),
-- Every stretch of months without a gap, by its two ends.
stretches AS (
    SELECT a.actor_id, a.payee_id, a.txn_month AS run_start, b.txn_month AS run_end, date_diff('month', a.txn_month, b.txn_month) + 1 AS run_months
    FROM months a JOIN months b ON b.actor_id = a.actor_id AND b.payee_id = a.payee_id AND b.txn_month >= a.txn_month
    WHERE (SELECT count(*) FROM months m WHERE m.actor_id = a.actor_id AND m.payee_id = a.payee_id AND m.txn_month BETWEEN a.txn_month AND b.txn_month)
          = date_diff('month', a.txn_month, b.txn_month) + 1
),
best AS (
    SELECT * FROM stretches WHERE run_months >= 3
    QUALIFY row_number() OVER (PARTITION BY actor_id, payee_id ORDER BY run_months DESC, run_start DESC) = 1
)
SELECT actor_id, payee_id, run_start, CAST(run_months AS INT) AS run_months, count(DISTINCT transaction_id) AS transactions,
       CAST(sum(transaction_amount) AS DECIMAL(38, 2)) AS amount
FROM (SELECT DISTINCT b.actor_id, b.payee_id, run_start, run_months, transaction_id, transaction_amount
      FROM best b JOIN payments p ON p.actor_id = b.actor_id AND p.payee_id = b.payee_id AND p.txn_month BETWEEN run_start AND run_end)
GROUP BY actor_id, payee_id, run_start, run_months
