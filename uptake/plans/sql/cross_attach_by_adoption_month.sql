WITH r AS (SELECT *, CAST(date_trunc('month', feature_first_activity_date) AS DATE) AS fa_month FROM pre_post WHERE feature_name IS NOT NULL),
g AS (
    SELECT feature_name, fa_month, 'month' AS level, count(DISTINCT actor_id) AS users, count(*) AS n,
           CAST(sum(txn_count_30_60_days_before) AS HUGEINT) AS b, CAST(sum(txn_count_30_60_days_after) AS HUGEINT) AS a
    FROM r GROUP BY 1, 2
    UNION ALL
    SELECT feature_name, CAST(NULL AS DATE), 'all', count(DISTINCT actor_id), count(*),
           CAST(sum(txn_count_30_60_days_before) AS HUGEINT), CAST(sum(txn_count_30_60_days_after) AS HUGEINT)
    FROM r GROUP BY 1
)
SELECT feature_name, fa_month, level, CAST(users AS BIGINT) AS users, CAST(b AS BIGINT) AS txns_before, CAST(a AS BIGINT) AS txns_after,
       sign(a - b) * ((200 * abs(a - b) + n) // (2 * n)) / CAST(100 AS DOUBLE) AS avg_change_per_user
FROM g
