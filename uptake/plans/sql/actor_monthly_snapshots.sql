WITH users AS (SELECT actor_id, min(onb_date) AS onb_date FROM cohort GROUP BY actor_id),
snapshots AS (
    SELECT u.actor_id, u.onb_date, CAST(g.s AS DATE) AS s
    FROM users u, generate_series(TIMESTAMP '2023-11-01', TIMESTAMP '2025-04-01', INTERVAL 1 MONTH) g(s) WHERE g.s > u.onb_date
),
amounts AS (
    SELECT actor_id, txn_date, sum(transaction_amount) AS amount
    FROM (SELECT DISTINCT actor_id, txn_date, transaction_id, transaction_amount FROM savings_legs_all) GROUP BY ALL
),
counts AS (
    SELECT n.actor_id, n.s, sum(txn_count) FILTER (n.s - txn_date BETWEEN 1 AND 30) AS txns_30d, sum(txn_count) FILTER (n.s - txn_date BETWEEN 1 AND 90) AS txns_90d,
           max(txn_date) FILTER (txn_date < n.s AND txn_count > 0) AS last_day, sum(txn_count) FILTER (txn_date - n.s BETWEEN 0 AND 89) AS txns_next_90d
    FROM snapshots n JOIN daily d ON d.actor_id = n.actor_id GROUP BY ALL
),
money AS (
    SELECT n.actor_id, n.s, sum(amount) AS amount_90d
    FROM snapshots n JOIN amounts a ON a.actor_id = n.actor_id AND n.s - a.txn_date BETWEEN 1 AND 90 GROUP BY ALL
),
used AS (
    SELECT n.actor_id, n.s, count(DISTINCT feature_name) AS features_used
    FROM snapshots n JOIN adoptions a ON a.actor_id = n.actor_id AND a.feature_first_activity_date < n.s GROUP BY ALL
)
SELECT n.actor_id, n.s AS snapshot_date, CAST(n.s - n.onb_date AS INTEGER) AS days_since_onboarding,
       CAST(coalesce(txns_30d, 0) AS BIGINT) AS txns_30d, CAST(coalesce(txns_90d, 0) AS BIGINT) AS txns_90d,
       CAST(coalesce(amount_90d, 0) AS DECIMAL(38, 2)) AS amount_90d, CAST(n.s - last_day AS INTEGER) AS days_since_last_txn,
       coalesce(features_used, 0) AS features_used, CAST(coalesce(txns_next_90d, 0) AS BIGINT) AS txns_next_90d
FROM snapshots n
LEFT JOIN counts c ON c.actor_id = n.actor_id AND c.s = n.s
LEFT JOIN money m ON m.actor_id = n.actor_id AND m.s = n.s
LEFT JOIN used u ON u.actor_id = n.actor_id AND u.s = n.s
