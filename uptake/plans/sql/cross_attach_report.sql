WITH grouped AS (
    SELECT feature_name, count(DISTINCT actor_id) AS users, count(*) AS n,
           CAST(sum(txn_count_30_60_days_before) AS HUGEINT) AS b,
           CAST(sum(txn_count_30_60_days_after) AS HUGEINT) AS a
    FROM pre_post GROUP BY feature_name
)
SELECT feature_name,
       CAST(users AS BIGINT) AS total_users_with_feature,
       CAST(b AS BIGINT) AS total_txns_30_60_days_before,
       CAST(a AS BIGINT) AS total_txns_30_60_days_after,
       sign(b) * ((200 * abs(b) + n) // (2 * n)) / CAST(100 AS DOUBLE) AS avg_txns_30_60_days_before_per_user,
       sign(a) * ((200 * abs(a) + n) // (2 * n)) / CAST(100 AS DOUBLE) AS avg_txns_30_60_days_after_per_user,
       CAST(a - b AS BIGINT) AS net_change_in_txns,
       sign(a - b) * ((200 * abs(a - b) + n) // (2 * n)) / CAST(100 AS DOUBLE) AS avg_change_per_user,
       CASE WHEN b > 0 THEN sign(a - b) * ((200 * abs(100 * (a - b)) + b) // (2 * b)) / CAST(100 AS DOUBLE) END AS percentage_change_per_user
FROM grouped
ORDER BY feature_name NULLS FIRST
