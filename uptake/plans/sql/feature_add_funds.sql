WITH x AS (SELECT 1)
SELECT actor_id, feature_activity_date, feature_name, feature_first_activity_date FROM activity
WHERE feature_name = 'Pay - Self transfer - Add Funds to Fi'
