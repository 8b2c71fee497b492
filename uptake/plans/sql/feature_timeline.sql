WITH x AS (SELECT 1)
SELECT * FROM feature_base ORDER BY actor_id, feature_activity_date NULLS FIRST
