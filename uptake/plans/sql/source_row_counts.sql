SELECT 'pay_transactions' AS source, CAST(count(*) AS BIGINT) AS row_count FROM pay_transactions
UNION ALL SELECT 'acquisition_details', count(*) FROM acquisition_details
UNION ALL SELECT 'user_base_fact', count(*) FROM user_base_fact
UNION ALL SELECT 'risk_indicators', count(*) FROM risk_indicators
UNION ALL SELECT 'fc_usage_base_static', count(*) FROM fc_usage_base_static
UNION ALL SELECT 'app_events', count(*) FROM app_events
