WITH x AS (SELECT 1)
SELECT actor_id, min(feature_activity_date) AS first_use_date FROM activity
WHERE feature_name = 'Pay - UPI Mapper' GROUP BY actor_id
