WITH RECURSIVE edges AS (
    SELECT DISTINCT least(actor_from_id, actor_to_id) AS a, greatest(actor_from_id, actor_to_id) AS b
    FROM pay_transactions
    WHERE transaction_status = 'SUCCESS' AND actor_from_id IS NOT NULL AND actor_to_id IS NOT NULL
      AND actor_from_id <> actor_to_id
),
d AS (SELECT a AS u, b AS v FROM edges UNION SELECT b, a FROM edges),
seeds AS (
    SELECT DISTINCT actor_id FROM risk_indicators
    WHERE upper(risk_status) IN ('01. LEA_BLOCKED', '02. FRAUD_BLOCKED') AND latest_risk_blocked_date <= DATE '2025-05-30'
),
walk(node, hops) AS (
    SELECT actor_id, 0 FROM seeds
    UNION
    SELECT d.v, w.hops + 1 FROM walk w JOIN d ON d.u = w.node WHERE w.hops < 3
)
SELECT node AS actor_id, CAST(min(hops) AS INTEGER) AS hops FROM walk
WHERE node NOT IN (SELECT actor_id FROM seeds)
GROUP BY node
