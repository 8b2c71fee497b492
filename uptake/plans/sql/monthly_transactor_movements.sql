WITH months AS (
    SELECT CAST(m AS DATE) AS txn_month FROM generate_series(TIMESTAMP '2023-10-01', TIMESTAMP '2025-06-01', INTERVAL 1 MONTH) t(m)
),
active AS (SELECT DISTINCT actor_id, txn_month FROM details WHERE txn_month IS NOT NULL),
seen AS (
    SELECT m.txn_month, u.actor_id,
           bool_or(a.txn_month = m.txn_month) AS now, bool_or(a.txn_month = m.txn_month - INTERVAL 1 MONTH) AS just_before,
           bool_or(a.txn_month < m.txn_month) AS earlier
    FROM months m CROSS JOIN (SELECT DISTINCT actor_id FROM active) u JOIN active a ON a.actor_id = u.actor_id
    GROUP BY ALL
)
SELECT m.txn_month, count(*) FILTER (now) AS active_users, count(*) FILTER (now AND NOT earlier) AS new_users,
       count(*) FILTER (now AND just_before) AS retained_users,
       count(*) FILTER (now AND earlier AND NOT just_before) AS returned_users,
       count(*) FILTER (NOT now AND just_before) AS lapsed_users
FROM months m LEFT JOIN seen s ON s.txn_month = m.txn_month
GROUP BY m.txn_month
