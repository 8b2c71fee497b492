WITH r AS (
    SELECT CASE WHEN transaction_id IS NULL THEN 'missing_transaction_id'
                WHEN transaction_status IS NULL THEN 'missing_status'
                WHEN credit_debit IS NULL THEN 'missing_direction'
                WHEN user_initiated_txn_flag IS NULL THEN 'missing_initiator_flag'
                WHEN actor_from_id IS NULL AND actor_to_id IS NULL THEN 'missing_parties'
                ELSE 'valid' END AS reason
    FROM pay_transactions
)
SELECT reason, CAST(count(*) AS BIGINT) AS row_count FROM r GROUP BY 1
