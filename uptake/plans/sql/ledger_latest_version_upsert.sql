WITH l AS (
    SELECT transaction_id, max(updated_at_ist) AS latest, count(*) AS n FROM pay_transactions
    WHERE transaction_id IS NOT NULL GROUP BY 1
)
SELECT l.transaction_id, l.latest AS updated_at_ist,
       (SELECT max(p.transaction_status) FROM pay_transactions p
        WHERE p.transaction_id = l.transaction_id AND p.updated_at_ist = l.latest) AS transaction_status,
       CAST(l.n AS BIGINT) AS row_versions
FROM l
