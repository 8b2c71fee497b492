WITH users AS (SELECT actor_id, min(onb_date) AS joined FROM cohort GROUP BY actor_id),
features AS (SELECT DISTINCT feature_name FROM adoptions WHERE feature_name <> 'Pay - UPI Mapper'),
-- Each user with each feature: days followed, and whether they end with the first use.
followed AS (
    SELECT f.feature_name,
           coalesce(a.feature_first_activity_date <= DATE '2025-06-30', false) AS started,
           least(coalesce(a.feature_first_activity_date, DATE '2025-06-30'), DATE '2025-06-30') - u.joined AS days
    FROM users u CROSS JOIN features f
    LEFT JOIN adoptions a ON a.actor_id = u.actor_id AND a.feature_name = f.feature_name
    WHERE a.actor_id IS NULL OR a.feature_first_activity_date >= u.joined
),
steps AS (
    SELECT e.feature_name, e.t, 1 - e.n / (SELECT count(*) FROM followed x WHERE x.feature_name = e.feature_name AND x.days >= e.t) AS stay
    FROM (SELECT feature_name, days AS t, count(*) AS n FROM followed WHERE started GROUP BY ALL) e
),
marks AS (SELECT feature_name, CAST(unnest([30, 90, 180, 365]) AS INT) AS day FROM features),
counted AS (
    SELECT m.*, (SELECT count(*) FROM followed x WHERE x.feature_name = m.feature_name AND x.days >= m.day) AS users_followed,
           (SELECT product(stay) FROM steps s WHERE s.feature_name = m.feature_name AND s.t <= m.day) AS unstarted
    FROM marks m
)
SELECT feature_name, day, users_followed, CASE WHEN users_followed > 0 THEN 1 - coalesce(unstarted, 1) END AS uptake FROM counted
