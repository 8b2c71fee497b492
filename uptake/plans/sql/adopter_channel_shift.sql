WITH per_day AS (
    SELECT actor_id, txn_date, count(DISTINCT transaction_id) FILTER (account_from_type = 'SAVINGS') AS savings,
           count(DISTINCT transaction_id) FILTER (account_from_type = 'TPAP ACCOUNT') AS app
    FROM all_legs WHERE account_from_type IN ('SAVINGS', 'TPAP ACCOUNT') GROUP BY ALL
),
near_use AS (
    SELECT a.actor_id, a.feature_name, d.savings, d.app, d.txn_date - a.feature_first_activity_date AS off
    FROM adoptions a LEFT JOIN per_day d ON d.actor_id = a.actor_id WHERE a.feature_name LIKE 'Pay - TPAP%'
),
sums AS (
    SELECT feature_name, count(DISTINCT actor_id) AS adopters,
           CAST(coalesce(sum(savings) FILTER (off BETWEEN -60 AND -30), 0) AS BIGINT) AS savings_before,
           CAST(coalesce(sum(savings) FILTER (off BETWEEN 30 AND 60), 0) AS BIGINT) AS savings_after,
           CAST(coalesce(sum(app) FILTER (off BETWEEN -60 AND -30), 0) AS BIGINT) AS app_before,
           CAST(coalesce(sum(app) FILTER (off BETWEEN 30 AND 60), 0) AS BIGINT) AS app_after
    FROM near_use GROUP BY feature_name
),
shares AS (
    SELECT *, app_before / nullif(app_before + savings_before, 0) AS app_share_before, app_after / nullif(app_after + savings_after, 0) AS app_share_after FROM sums
)
SELECT *, app_share_after - app_share_before AS share_change FROM shares
