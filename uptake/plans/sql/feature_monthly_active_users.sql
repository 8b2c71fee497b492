WITH m AS (SELECT *, CAST(date_trunc('month', feature_activity_date) AS DATE) AS activity_month FROM activity)
SELECT feature_name, activity_month, CAST(count(DISTINCT actor_id) AS BIGINT) AS active_users,
       CAST(count(DISTINCT CASE WHEN CAST(date_trunc('month', feature_first_activity_date) AS DATE) = activity_month THEN actor_id END) AS BIGINT) AS new_users,
       CAST(count(DISTINCT (actor_id, feature_activity_date)) AS BIGINT) AS active_days
FROM m GROUP BY 1, 2
