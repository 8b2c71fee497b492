WITH x AS (SELECT 1)
SELECT * FROM offsets
