WITH x AS (SELECT 1)
SELECT CAST(date_trunc('month', CAST(server_created_at_ist AS DATE)) AS DATE) AS created_month,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(CASE WHEN debited_at_ist IS NOT NULL AND credited_at_ist IS NOT NULL THEN 1 END) AS BIGINT) AS both_times,
       CAST(count(CASE WHEN CAST(debited_at_ist AS DATE) <> CAST(credited_at_ist AS DATE) THEN 1 END) AS BIGINT) AS mismatched,
       CASE WHEN count(CASE WHEN debited_at_ist IS NOT NULL AND credited_at_ist IS NOT NULL THEN 1 END) > 0
            THEN CAST(count(CASE WHEN CAST(debited_at_ist AS DATE) <> CAST(credited_at_ist AS DATE) THEN 1 END) AS DOUBLE)
                 / count(CASE WHEN debited_at_ist IS NOT NULL AND credited_at_ist IS NOT NULL THEN 1 END) END AS share
FROM pay_transactions WHERE transaction_status = 'SUCCESS' GROUP BY 1
