WITH fa AS (SELECT DISTINCT actor_id, feature_name, feature_first_activity_date FROM adoptions WHERE feature_name IS NOT NULL),
sizes AS (SELECT feature_name, count(*) AS adopters FROM fa GROUP BY 1),
weeks AS (SELECT range AS week FROM range(0, 13)),
act AS (
    SELECT fa.feature_name, CAST(floor((t.txn_date - fa.feature_first_activity_date) / 7) AS INTEGER) AS week,
           count(DISTINCT (fa.actor_id, fa.feature_first_activity_date)) AS retained
    FROM fa JOIN daily t ON t.actor_id = fa.actor_id
    WHERE t.txn_count > 0 AND t.txn_date - fa.feature_first_activity_date BETWEEN 0 AND 90
    GROUP BY 1, 2
)
SELECT s.feature_name, CAST(w.week AS INTEGER) AS week, CAST(s.adopters AS BIGINT) AS adopters,
       CAST(coalesce(a.retained, 0) AS BIGINT) AS retained, CAST(coalesce(a.retained, 0) AS DOUBLE) / s.adopters AS retention
FROM sizes s CROSS JOIN weeks w LEFT JOIN act a ON a.feature_name = s.feature_name AND a.week = w.week
