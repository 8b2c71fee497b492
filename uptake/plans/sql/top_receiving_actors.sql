WITH c AS (
    SELECT actor_id, count(DISTINCT transaction_id) AS txn_count FROM savings_legs_all
    WHERE side = 'C' AND actor_id IS NOT NULL GROUP BY 1
),
r AS (SELECT *, row_number() OVER (ORDER BY txn_count DESC, actor_id) AS rank,
             CAST(txn_count AS DOUBLE) / sum(txn_count) OVER () AS share FROM c)
SELECT CAST(rank AS INTEGER) AS rank, actor_id, CAST(txn_count AS BIGINT) AS txn_count, share FROM r WHERE rank <= 100
