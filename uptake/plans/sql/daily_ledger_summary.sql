WITH t AS (
    SELECT CAST(server_created_at_ist AS DATE) AS day, payment_protocol, transaction_id, count(*) AS n,
           max(CASE WHEN transaction_status = 'SUCCESS' THEN transaction_amount END) AS amt,
           max(CASE WHEN transaction_status = 'SUCCESS' THEN 1 ELSE 0 END) AS ok
    FROM pay_transactions GROUP BY 1, 2, 3
)
SELECT day, payment_protocol, CAST(sum(n) AS BIGINT) AS rows, CAST(count(transaction_id) AS BIGINT) AS transactions,
       CAST(sum(ok) AS BIGINT) AS successful, CAST(coalesce(sum(amt), 0) AS DECIMAL(38, 2)) AS success_amount
FROM t GROUP BY 1, 2
