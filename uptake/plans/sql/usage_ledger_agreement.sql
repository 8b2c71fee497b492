WITH usage_days AS (SELECT DISTINCT actor_id, daily_date AS day FROM pay_usage),
ledger_days AS (
    SELECT DISTINCT actor_id, txn_date AS day FROM all_legs WHERE account_from_type IN ('SAVINGS', 'TPAP ACCOUNT')
),
days AS (
    SELECT coalesce(u.actor_id, l.actor_id) AS actor_id, coalesce(u.day, l.day) AS day, u.day IS NOT NULL AS used, l.day IS NOT NULL AS booked
    FROM usage_days u FULL JOIN ledger_days l ON l.actor_id = u.actor_id AND l.day = u.day
)
SELECT CAST(date_trunc('month', day) AS DATE) AS activity_month, count(*) FILTER (used AND booked) AS days_both,
       count(*) FILTER (used AND NOT booked) AS days_usage_only, count(*) FILTER (booked AND NOT used) AS days_ledger_only
FROM days WHERE actor_id IS NOT NULL AND day BETWEEN DATE '2023-10-01' AND DATE '2025-06-30'
GROUP BY 1
