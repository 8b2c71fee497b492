WITH x AS (SELECT 1)
SELECT actor_id, feature_name, min(feature_activity_date) AS first_use_date, max(feature_activity_date) AS last_use_date
FROM activity GROUP BY 1, 2
