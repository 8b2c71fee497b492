WITH r AS (
    SELECT DISTINCT actor_id, onb_date, feature_name, feature_first_activity_date,
           CAST(feature_first_activity_date - onb_date AS INTEGER) AS days
    FROM feature_base WHERE feature_name IS NOT NULL
),
ranked AS (SELECT feature_name, days, row_number() OVER (PARTITION BY feature_name ORDER BY days) AS pos,
                  count(*) OVER (PARTITION BY feature_name) AS n FROM r)
SELECT feature_name, CAST(max(n) AS BIGINT) AS pairs, CAST(min(days) AS INTEGER) AS min_days,
       CAST(max(CASE WHEN pos = (n + 1) // 2 THEN days END) AS INTEGER) AS median_days,
       CAST(max(days) AS INTEGER) AS max_days,
       CAST(count(CASE WHEN days < 0 THEN 1 END) AS DOUBLE) / count(*) AS share_before_onboarding
FROM ranked GROUP BY feature_name
