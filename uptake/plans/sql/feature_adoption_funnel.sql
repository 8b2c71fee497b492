WITH users AS (SELECT count(DISTINCT actor_id) AS cohort_users FROM cohort),
habits AS (
    SELECT feature_name, actor_id, count(DISTINCT feature_activity_date) AS days, count(DISTINCT date_trunc('month', feature_activity_date)) AS months
    FROM activity GROUP BY ALL
)
SELECT feature_name, any_value(cohort_users) AS cohort_users, count(*) AS users_tried,
       count(*) FILTER (days >= 2) AS users_2_days, count(*) FILTER (months >= 2) AS users_2_months,
       count(*) / any_value(cohort_users) AS share_tried, count(*) FILTER (days >= 2) / any_value(cohort_users) AS share_2_days,
       count(*) FILTER (months >= 2) / any_value(cohort_users) AS share_2_months
FROM habits, users GROUP BY feature_name
