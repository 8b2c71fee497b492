WITH o AS (SELECT onb_month, count(DISTINCT actor_id) AS onboarded FROM onboarded GROUP BY 1),
e AS (SELECT onb_month, count(DISTINCT actor_id) AS eligible FROM cohort GROUP BY 1)
SELECT o.onb_month, CAST(o.onboarded AS BIGINT) AS onboarded, CAST(coalesce(e.eligible, 0) AS BIGINT) AS eligible,
       CAST(coalesce(e.eligible, 0) AS DOUBLE) / o.onboarded AS share_eligible
FROM o LEFT JOIN e ON e.onb_month = o.onb_month
