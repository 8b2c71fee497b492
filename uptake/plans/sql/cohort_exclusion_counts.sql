WITH ob AS (SELECT DISTINCT actor_id FROM onboarded)
SELECT 'onboarded' AS reason, CAST(count(*) AS BIGINT) AS actors FROM ob
UNION ALL SELECT 'min_kyc', count(*) FROM ob WHERE actor_id IN (SELECT actor_id FROM min_kyc)
UNION ALL SELECT 'risk_blocked', count(*) FROM ob WHERE actor_id IN (SELECT actor_id FROM risk_blocked)
UNION ALL SELECT 'closed', count(*) FROM ob WHERE actor_id IN (SELECT actor_id FROM closed)
UNION ALL SELECT 'eligible', count(DISTINCT actor_id) FROM cohort
