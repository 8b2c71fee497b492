WITH fa AS (SELECT actor_id, feature_name, feature_first_activity_date AS d FROM adoptions WHERE feature_name IS NOT NULL),
per_feature AS (SELECT feature_name, count(DISTINCT actor_id) AS users FROM fa GROUP BY 1),
pairs AS (
    SELECT x.feature_name AS feature_a, y.feature_name AS feature_b,
           count(DISTINCT x.actor_id) AS users_both,
           count(DISTINCT CASE WHEN x.d < y.d THEN x.actor_id END) AS a_first,
           count(DISTINCT CASE WHEN y.d < x.d THEN x.actor_id END) AS b_first,
           count(DISTINCT CASE WHEN x.d = y.d THEN x.actor_id END) AS same_day
    FROM fa x JOIN fa y ON x.actor_id = y.actor_id AND x.feature_name < y.feature_name
    GROUP BY 1, 2
)
SELECT p.feature_a, p.feature_b, CAST(p.users_both AS BIGINT) AS users_both, CAST(p.a_first AS BIGINT) AS a_first,
       CAST(p.b_first AS BIGINT) AS b_first, CAST(p.same_day AS BIGINT) AS same_day,
       CAST(ua.users AS BIGINT) AS users_a, CAST(ub.users AS BIGINT) AS users_b
FROM pairs p JOIN per_feature ua ON ua.feature_name = p.feature_a JOIN per_feature ub ON ub.feature_name = p.feature_b
