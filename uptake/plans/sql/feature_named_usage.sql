WITH x AS (SELECT 1)
SELECT actor_id, feature_activity_date, feature_name, feature_first_activity_date FROM activity
WHERE feature_name IN ('Pay - Any', 'Pay - Debit - P2M - COLLECT REQUEST',
                       'Pay - Debit - Off App - P2M - ENACH', 'Pay - Debit - UPI Autopay')
