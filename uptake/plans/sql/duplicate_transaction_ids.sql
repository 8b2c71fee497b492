WITH w AS (
    SELECT *, count(*) AS copies FROM pay_transactions WHERE transaction_id IS NOT NULL
    GROUP BY ALL
)
SELECT transaction_id, CAST(sum(copies) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(count(DISTINCT transaction_status) AS BIGINT) AS statuses, CAST(count(DISTINCT credit_debit) AS BIGINT) AS directions
FROM w GROUP BY transaction_id HAVING sum(copies) >= 2
