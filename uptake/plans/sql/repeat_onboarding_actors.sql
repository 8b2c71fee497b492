WITH x AS (SELECT 1)
SELECT actor_id, CAST(count(DISTINCT CAST(account_created_at_ist AS DATE)) AS BIGINT) AS onboarding_dates,
       min(CAST(account_created_at_ist AS DATE)) AS first_onb_date, max(CAST(account_created_at_ist AS DATE)) AS last_onb_date
FROM acquisition_details WHERE account_created_at_ist IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT CAST(account_created_at_ist AS DATE)) >= 2
