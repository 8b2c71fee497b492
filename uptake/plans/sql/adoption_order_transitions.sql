WITH fa AS (SELECT actor_id, feature_name, feature_first_activity_date AS d FROM adoptions WHERE feature_name IS NOT NULL),
nxt AS (
    SELECT x.actor_id, x.feature_name, (SELECT min(y.d) FROM fa y WHERE y.actor_id = x.actor_id AND y.d > x.d) AS next_d
    FROM fa x
)
SELECT n.feature_name AS from_feature, y.feature_name AS to_feature, CAST(count(DISTINCT n.actor_id) AS BIGINT) AS users
FROM nxt n JOIN fa y ON y.actor_id = n.actor_id AND y.d = n.next_d
GROUP BY 1, 2
