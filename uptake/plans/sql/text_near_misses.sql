WITH tests(source, column_name, how, expected) AS (VALUES
    ('pay_transactions', 'transaction_status', 'equal', 'SUCCESS'),
    ('pay_transactions', 'account_from_type', 'equal', 'SAVINGS'),
    ('pay_transactions', 'account_from_type', 'equal', 'TPAP ACCOUNT'),
    ('pay_transactions', 'account_to_type', 'equal', 'SAVINGS'),
    ('pay_transactions', 'account_to_type', 'equal', 'TPAP ACCOUNT'),
    ('pay_transactions', 'ui_entry_point', 'equal', 'TIMELINE'),
    ('pay_transactions', 'payment_protocol', 'equal', 'IMPS'),
    ('pay_transactions', 'payment_protocol', 'equal', 'NEFT'),
    ('pay_transactions', 'payment_protocol', 'equal', 'RTGS'),
    ('pay_transactions', 'add_funds_method', 'equal', 'TPAP Add Funds'),
    ('pay_transactions', 'credit_debit', 'any case', 'CREDIT'),
    ('pay_transactions', 'credit_debit', 'any case', 'DEBIT'),
    ('user_base_fact', 'current_kyc_level', 'equal', 'Min KYC'),
    ('risk_indicators', 'risk_status', 'any case', '01. LEA_BLOCKED'),
    ('risk_indicators', 'risk_status', 'any case', '02. FRAUD_BLOCKED'),
    ('fc_usage_base_static', 'product', 'any case', 'pay'),
    ('fc_usage_base_static', 'feature', 'equal', 'Pay - Any'),
    ('fc_usage_base_static', 'feature', 'equal', 'Pay - Debit - P2M - COLLECT REQUEST'),
    ('fc_usage_base_static', 'feature', 'equal', 'Pay - Debit - Off App - P2M - ENACH'),
    ('fc_usage_base_static', 'feature', 'equal', 'Pay - Debit - UPI Autopay'),
    ('fc_usage_base_static', 'feature', 'contains', 'Off App'),
    ('fc_usage_base_static', 'feature', 'contains', 'On App'),
    ('fc_usage_base_static', 'feature', 'contains', 'P2P'),
    ('fc_usage_base_static', 'feature', 'contains', 'P2M'),
    ('app_events', 'flow_name', 'equal', 'pay'),
    ('app_events', 'event', 'equal', 'UpiNumberLinked'),
    ('app_events', 'event', 'equal', 'UpiNumberUnlinked'),
    ('app_events', 'event', 'equal', 'UpiNumberInitiateLink')
),
stored AS (
    SELECT 'pay_transactions' AS source, * FROM (UNPIVOT (SELECT transaction_status, account_from_type, account_to_type, ui_entry_point,
        payment_protocol, add_funds_method, credit_debit FROM pay_transactions) ON COLUMNS(*) INTO NAME column_name VALUE v)
    UNION ALL SELECT 'user_base_fact', 'current_kyc_level', current_kyc_level FROM user_base_fact
    UNION ALL SELECT 'risk_indicators', 'risk_status', risk_status FROM risk_indicators
    UNION ALL SELECT 'fc_usage_base_static', 'product', product FROM fc_usage_base_static
    UNION ALL SELECT 'fc_usage_base_static', 'feature', feature FROM fc_usage_base_static
    UNION ALL SELECT 'app_events', 'flow_name', flow_name FROM app_events
    UNION ALL SELECT 'app_events', 'event', event FROM app_events
),
counted AS (
    SELECT source, column_name, v, count(*) AS row_count, lower(regexp_replace(v, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')) AS plain
    FROM stored WHERE v IS NOT NULL GROUP BY ALL
)
SELECT source, column_name, expected, v AS stored_value, row_count
FROM counted JOIN tests USING (source, column_name)
WHERE CASE how WHEN 'equal' THEN v <> expected AND plain = lower(expected)
               WHEN 'any case' THEN lower(v) <> lower(expected) AND plain = lower(expected)
               ELSE NOT contains(v, expected) AND contains(plain, lower(expected)) END
