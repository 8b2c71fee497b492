WITH firsts AS (
    SELECT actor_id, acquisition_channel,
           row_number() OVER (PARTITION BY actor_id ORDER BY account_created_at_ist, acquisition_channel IS NULL, acquisition_channel) AS rn
    FROM acquisition_details WHERE account_created_at_ist IS NOT NULL
),
members AS (
    SELECT DISTINCT c.actor_id, coalesce(f.acquisition_channel, 'UNKNOWN') AS channel
    FROM cohort c LEFT JOIN firsts f ON f.actor_id = c.actor_id AND f.rn = 1
),
sizes AS (SELECT channel, count(DISTINCT actor_id) AS cohort_users FROM members GROUP BY 1),
g AS (
    SELECT m.channel, a.feature_name, count(DISTINCT a.actor_id) AS adopters
    FROM adoptions a JOIN members m ON m.actor_id = a.actor_id
    WHERE a.feature_name IS NOT NULL GROUP BY 1, 2
)
SELECT g.channel, g.feature_name, CAST(s.cohort_users AS BIGINT) AS cohort_users, CAST(g.adopters AS BIGINT) AS adopters,
       CAST(g.adopters AS DOUBLE) / s.cohort_users AS adoption_rate
FROM g JOIN sizes s ON s.channel = g.channel
