WITH x AS (SELECT 1)
SELECT actor_id, feature_name, feature_first_activity_date, fa_month FROM delayed
