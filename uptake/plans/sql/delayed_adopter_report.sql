WITH grouped AS (
    SELECT feature_name,
           CAST(coalesce(sum(CASE WHEN mx_months = 'M2' THEN txn_count END), 0) AS HUGEINT) AS ta,
           CAST(count(DISTINCT CASE WHEN mx_months = 'M2' THEN actor_id END) AS HUGEINT) AS ua,
           CAST(coalesce(sum(CASE WHEN mx_months = '-M2' THEN txn_count END), 0) AS HUGEINT) AS tb,
           CAST(count(DISTINCT CASE WHEN mx_months = '-M2' THEN actor_id END) AS HUGEINT) AS ub
    FROM windowed GROUP BY feature_name
)
SELECT feature_name,
       CAST(ta AS BIGINT) AS "M2_txns",
       CAST(ua AS BIGINT) AS "M2_users",
       CASE WHEN ua > 0 THEN sign(ta) * ((200 * ta + ua) // (2 * ua)) / CAST(100 AS DOUBLE) END AS "M2_avg_txns",
       CAST(tb AS BIGINT) AS "-M2_txns",
       CAST(ub AS BIGINT) AS "-M2_users",
       CASE WHEN ub > 0 THEN sign(tb) * ((200 * tb + ub) // (2 * ub)) / CAST(100 AS DOUBLE) END AS "-M2_avg_txns",
       CASE WHEN ub > 0 AND ua > 0 AND tb > 0
            THEN ((200 * 100 * tb * ua + ub * ta) // (2 * ub * ta)) / CAST(100 AS DOUBLE) END AS "M2_percentage_change"
FROM grouped
ORDER BY feature_name NULLS FIRST
