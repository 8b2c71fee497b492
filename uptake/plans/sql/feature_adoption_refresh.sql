WITH cross_rows AS (SELECT DISTINCT feature_name FROM pre_post),
delayed_rows AS (SELECT DISTINCT feature_name FROM windowed)
SELECT 'pay_details' AS output_name, CAST(count(*) AS BIGINT) AS row_count FROM details
UNION ALL SELECT 'pay_features_base', count(*) FROM feature_base
UNION ALL SELECT 'cross_attach_report', count(*) FROM cross_rows
UNION ALL SELECT 'delayed_adopter_report', count(*) FROM delayed_rows
