WITH state AS (
    SELECT actor_id, updated_at_ist AS t, coalesce(upper(max(risk_status)) IN ('01. LEA_BLOCKED', '02. FRAUD_BLOCKED'), false) AS blocks
    FROM risk_indicators WHERE actor_id IS NOT NULL AND updated_at_ist IS NOT NULL GROUP BY ALL
),
-- Counting the states that do not block numbers the unbroken periods between them.
numbered AS (
    SELECT *, count(*) FILTER (NOT blocks) OVER (PARTITION BY actor_id ORDER BY t) AS period FROM state
),
free AS (SELECT actor_id, period, t FROM numbered WHERE NOT blocks),
periods AS (
    SELECT n.actor_id, min(n.t) AS blocked_from, any_value(f.t) AS blocked_until
    FROM numbered n LEFT JOIN free f ON f.actor_id = n.actor_id AND f.period = n.period + 1
    WHERE n.blocks GROUP BY n.actor_id, n.period
),
sent AS (
    SELECT actor_from_id, transaction_id, transaction_amount, coalesce(debited_at_ist, server_created_at_ist) AS t
    FROM pay_transactions
    WHERE transaction_status = 'SUCCESS' AND user_initiated_txn_flag = 1 AND upper(credit_debit) <> 'CREDIT' AND account_from_type = 'SAVINGS'
      AND CAST(date_trunc('month', coalesce(debited_at_ist, server_created_at_ist)) AS DATE) BETWEEN DATE '2023-10-01' AND DATE '2025-06-30'
),
paid AS (
    SELECT DISTINCT p.actor_id, p.blocked_from, s.transaction_id, s.transaction_amount
    FROM periods p JOIN sent s ON s.actor_from_id = p.actor_id AND s.t >= p.blocked_from AND (p.blocked_until IS NULL OR s.t < p.blocked_until)
)
SELECT p.actor_id, p.blocked_from, p.blocked_until, count(DISTINCT d.transaction_id) AS transactions,
       CAST(coalesce(sum(d.transaction_amount), 0) AS DECIMAL(38, 2)) AS amount
FROM periods p LEFT JOIN paid d ON d.actor_id = p.actor_id AND d.blocked_from = p.blocked_from
GROUP BY p.actor_id, p.blocked_from, p.blocked_until
