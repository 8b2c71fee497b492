WITH pp AS (
    SELECT a.actor_id, a.feature_name,
           coalesce(sum(CASE WHEN t.txn_date - a.feature_first_activity_date BETWEEN -30 AND -1 THEN t.txn_count END), 0) AS b1,
           coalesce(sum(CASE WHEN t.txn_date - a.feature_first_activity_date BETWEEN 1 AND 30 THEN t.txn_count END), 0) AS a1
    FROM adoptions a LEFT JOIN daily t ON t.actor_id = a.actor_id
    GROUP BY a.actor_id, a.feature_name, a.feature_first_activity_date
),
grouped AS (
    SELECT feature_name, count(DISTINCT actor_id) AS users, count(*) AS n,
           CAST(sum(b1) AS HUGEINT) AS b, CAST(sum(a1) AS HUGEINT) AS a
    FROM pp GROUP BY feature_name
)
SELECT feature_name,
       CAST(users AS BIGINT) AS total_users_with_feature,
       CAST(b AS BIGINT) AS total_txns_before,
       CAST(a AS BIGINT) AS total_txns_after,
       sign(b) * ((200 * abs(b) + n) // (2 * n)) / CAST(100 AS DOUBLE) AS avg_txns_before_per_user,
       sign(a) * ((200 * abs(a) + n) // (2 * n)) / CAST(100 AS DOUBLE) AS avg_txns_after_per_user,
       CAST(a - b AS BIGINT) AS net_change_in_txns,
       sign(a - b) * ((200 * abs(a - b) + n) // (2 * n)) / CAST(100 AS DOUBLE) AS avg_change_per_user,
       CASE WHEN b > 0 THEN sign(a - b) * ((200 * abs(100 * (a - b)) + b) // (2 * b)) / CAST(100 AS DOUBLE) END AS percentage_change_per_user
FROM grouped
ORDER BY feature_name NULLS FIRST
