WITH sizes AS (SELECT onb_month, count(DISTINCT actor_id) AS cohort_users FROM cohort GROUP BY 1),
g AS (
    SELECT onb_month, feature_name, count(DISTINCT actor_id) AS adopters,
           count(DISTINCT CASE WHEN feature_first_activity_date - onb_date BETWEEN 0 AND 30 THEN actor_id END) AS adopters_30d
    FROM feature_base WHERE feature_name IS NOT NULL GROUP BY 1, 2
)
SELECT g.onb_month, g.feature_name, CAST(s.cohort_users AS BIGINT) AS cohort_users, CAST(g.adopters AS BIGINT) AS adopters,
       CAST(g.adopters_30d AS BIGINT) AS adopters_30d, CAST(g.adopters AS DOUBLE) / s.cohort_users AS adoption_rate
FROM g JOIN sizes s ON s.onb_month = g.onb_month
