WITH x AS (SELECT 1)
SELECT feature_name, CAST(count(*) AS BIGINT) AS adopters,
       CAST(count(CASE WHEN feature_first_activity_date - 60 >= DATE '2023-10-01' AND feature_first_activity_date + 60 <= DATE '2025-06-30' THEN 1 END) AS BIGINT) AS full_30_60,
       CAST(count(CASE WHEN feature_first_activity_date - 90 >= DATE '2023-10-01' AND feature_first_activity_date + 90 <= DATE '2025-06-30' THEN 1 END) AS BIGINT) AS full_61_90,
       CAST(count(CASE WHEN feature_first_activity_date - 60 >= DATE '2023-10-01' AND feature_first_activity_date + 60 <= DATE '2025-06-30' THEN 1 END) AS DOUBLE) / count(*) AS share_full_30_60
FROM adoptions WHERE feature_name IS NOT NULL GROUP BY 1
