WITH x AS (SELECT 1)
SELECT * FROM cohort c WHERE NOT EXISTS (SELECT 1 FROM savings_legs_all l WHERE l.actor_id = c.actor_id)
