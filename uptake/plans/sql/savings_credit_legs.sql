WITH x AS (SELECT 1)
SELECT * EXCLUDE (side) FROM savings_legs_all WHERE side = 'C'
