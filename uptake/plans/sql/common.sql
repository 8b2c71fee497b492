-- Shared relations of the adoption analysis, with the default parameters:
-- period 2023-10-01 .. 2025-06-30, risk cutoff 2025-05-30, UPI-number linking
-- from 2025-01-30. half-up rounding is written out where used:
-- sign(n) * ((200*|n| + d) // (2*d)) / 100, for d > 0.
ledger_sides AS (
    SELECT actor_from_id AS actor_id, transaction_id, transaction_amount, order_workflow, credit_debit,
           CAST(coalesce(debited_at_ist, server_created_at_ist) AS DATE) AS txn_date,
           raw_notification_details, domestic_international, user_initiated_txn_flag, ui_entry_point,
           payment_protocol, on_app_flag, deemed_flag, add_funds_method, tags,
           account_from_type AS account_from_type, 'D' AS side, transaction_status
    FROM pay_transactions
    WHERE upper(credit_debit) <> 'CREDIT'
    UNION ALL
    SELECT actor_to_id, transaction_id, transaction_amount, order_workflow, credit_debit,
           CAST(coalesce(credited_at_ist, server_created_at_ist) AS DATE),
           raw_notification_details, domestic_international, user_initiated_txn_flag, ui_entry_point,
           payment_protocol, on_app_flag, deemed_flag, add_funds_method, tags,
           account_to_type, 'C', transaction_status
    FROM pay_transactions
    WHERE upper(credit_debit) <> 'DEBIT'
),
all_legs AS (
    SELECT actor_id, transaction_id, transaction_amount, order_workflow, credit_debit,
           CAST(date_trunc('month', txn_date) AS DATE) AS txn_month, txn_date,
           raw_notification_details, domestic_international, user_initiated_txn_flag, ui_entry_point,
           payment_protocol, on_app_flag, deemed_flag, add_funds_method, tags, account_from_type, side
    FROM ledger_sides
    WHERE transaction_status = 'SUCCESS' AND user_initiated_txn_flag = 1
      AND CAST(date_trunc('month', txn_date) AS DATE) BETWEEN DATE '2023-10-01' AND DATE '2025-06-30'
),
savings_legs_all AS (SELECT * FROM all_legs WHERE account_from_type = 'SAVINGS'),
tpap_legs_all AS (SELECT * FROM all_legs WHERE account_from_type = 'TPAP ACCOUNT'),
onboarded AS (
    SELECT DISTINCT actor_id, CAST(account_created_at_ist AS DATE) AS onb_date,
           CAST(date_trunc('month', CAST(account_created_at_ist AS DATE)) AS DATE) AS onb_month
    FROM acquisition_details
    WHERE CAST(account_created_at_ist AS DATE) BETWEEN DATE '2023-10-01' AND DATE '2025-06-30'
),
min_kyc AS (
    SELECT DISTINCT actor_id FROM user_base_fact
    WHERE current_kyc_level = 'Min KYC' AND onb_success_date BETWEEN DATE '2023-10-01' AND DATE '2025-06-30'
),
risk_blocked AS (
    SELECT actor_id, latest_risk_blocked_date AS risk_blocked_date,
           CAST(date_trunc('month', latest_risk_blocked_date) AS DATE) AS risk_blocked_month
    FROM risk_indicators
    WHERE upper(risk_status) IN ('01. LEA_BLOCKED', '02. FRAUD_BLOCKED')
      AND latest_risk_blocked_date <= DATE '2025-05-30'
),
closed AS (SELECT actor_id FROM user_base_fact WHERE account_closed_flag = 1),
cohort AS (
    SELECT o.* FROM onboarded o
    WHERE NOT EXISTS (SELECT 1 FROM min_kyc x WHERE x.actor_id = o.actor_id)
      AND NOT EXISTS (SELECT 1 FROM risk_blocked x WHERE x.actor_id = o.actor_id)
      AND NOT EXISTS (SELECT 1 FROM closed x WHERE x.actor_id = o.actor_id)
),
pay_usage AS (SELECT * FROM fc_usage_base_static WHERE lower(product) = 'pay'),
labelled AS (
    SELECT actor_id, txn_date AS d, 'Pay - Bank transfer (non UPI)' AS f FROM savings_legs_all
        WHERE payment_protocol IN ('IMPS', 'NEFT', 'RTGS')
    UNION ALL SELECT actor_id, txn_date, 'Pay - FiFed - UPI - Phone Number' FROM savings_legs_all
        WHERE ui_entry_point = 'TIMELINE' AND credit_debit <> 'Credit'
    UNION ALL SELECT actor_id, txn_date, 'Pay - FiFed - UPI - QR Scan' FROM savings_legs_all
        WHERE lower(ui_entry_point) LIKE '%qr%' AND credit_debit <> 'Credit'
    UNION ALL SELECT actor_id, txn_date, 'Pay - Intent' FROM savings_legs_all
        WHERE lower(ui_entry_point) LIKE '%intent%' AND credit_debit <> 'Credit'
    UNION ALL SELECT actor_id, daily_date, feature FROM pay_usage
        WHERE feature IN ('Pay - Any', 'Pay - Debit - P2M - COLLECT REQUEST',
                          'Pay - Debit - Off App - P2M - ENACH', 'Pay - Debit - UPI Autopay')
    UNION ALL SELECT actor_id, daily_date, 'Pay - Off app' FROM pay_usage WHERE feature LIKE '%Off App%'
    UNION ALL SELECT actor_id, daily_date, 'Pay - On app' FROM pay_usage WHERE feature LIKE '%On App%'
    UNION ALL SELECT actor_id, daily_date, 'Pay - P2P' FROM pay_usage WHERE feature LIKE '%P2P%'
    UNION ALL SELECT actor_id, daily_date, 'Pay - P2M' FROM pay_usage WHERE feature LIKE '%P2M%'
    UNION ALL SELECT actor_id, txn_date, 'Pay - Self transfer - Add Funds to Fi' FROM savings_legs_all
        WHERE add_funds_method = 'TPAP Add Funds'
    UNION ALL SELECT actor_id, txn_date, 'Pay - Standing Instructions' FROM savings_legs_all
        WHERE tags IS NOT NULL AND len(list_filter(tags, lambda x: lower(x) LIKE '%standing%')) > 0
    UNION ALL SELECT actor_id, txn_date, 'Pay - TPAP - Rupay CC' FROM tpap_legs_all
        WHERE lower(account_from_type) LIKE '%credit%'
    UNION ALL SELECT actor_id, txn_date, 'Pay - TPAP - UPI - Phone Number' FROM tpap_legs_all
        WHERE ui_entry_point = 'TIMELINE' AND credit_debit <> 'Credit'
    UNION ALL SELECT actor_id, txn_date, 'Pay - TPAP - UPI - QR Scan' FROM tpap_legs_all
        WHERE lower(ui_entry_point) LIKE '%qr%' AND credit_debit <> 'Credit'
    UNION ALL SELECT user_id, CAST(timezone('UTC', "timestamp") AS DATE), 'Pay - UPI Mapper' FROM app_events
        WHERE flow_name = 'pay' AND event IN ('UpiNumberLinked', 'UpiNumberUnlinked', 'UpiNumberInitiateLink')
          AND CAST(timezone('UTC', "timestamp") AS DATE) >= DATE '2025-01-30' AND "date" >= DATE '2025-01-30'
    UNION ALL SELECT actor_id, txn_date, 'Pay - via timeline (FiFed and TPAP)' FROM savings_legs_all
    UNION ALL SELECT actor_id, txn_date, 'Pay - via timeline (FiFed and TPAP)' FROM tpap_legs_all
),
activity AS (
    SELECT actor_id, d AS feature_activity_date, f AS feature_name,
           min(d) OVER (PARTITION BY actor_id, f) AS feature_first_activity_date
    FROM (SELECT DISTINCT actor_id, d, f FROM labelled WHERE actor_id IN (SELECT actor_id FROM cohort))
),
feature_base AS (
    SELECT c.actor_id, c.onb_date, c.onb_month, a.feature_activity_date, a.feature_name, a.feature_first_activity_date
    FROM cohort c LEFT JOIN activity a ON a.actor_id = c.actor_id
),
details AS (
    SELECT c.actor_id, c.onb_date, c.onb_month, l.transaction_id, l.transaction_amount, l.order_workflow,
           l.credit_debit, l.txn_month, l.txn_date, l.raw_notification_details, l.domestic_international,
           l.user_initiated_txn_flag, l.ui_entry_point, l.payment_protocol, l.on_app_flag, l.deemed_flag,
           l.add_funds_method, l.tags, l.account_from_type
    FROM cohort c LEFT JOIN savings_legs_all l ON l.actor_id = c.actor_id
),
daily AS (
    SELECT actor_id, txn_date, count(DISTINCT transaction_id) AS txn_count FROM details GROUP BY actor_id, txn_date
),
adoptions AS (
    SELECT DISTINCT actor_id, feature_name, feature_first_activity_date,
           CAST(date_trunc('month', feature_first_activity_date) AS DATE) AS fa_month
    FROM feature_base
),
around_first_use AS (
    SELECT a.actor_id, a.feature_name, a.feature_first_activity_date, t.txn_count,
           t.txn_date - a.feature_first_activity_date AS day_offset
    FROM adoptions a LEFT JOIN daily t ON t.actor_id = a.actor_id
),
pre_post AS (
    SELECT actor_id, feature_name, feature_first_activity_date,
           CAST(coalesce(sum(txn_count) FILTER (day_offset BETWEEN 30 AND 60), 0) AS BIGINT) AS txn_count_30_60_days_after,
           CAST(coalesce(sum(txn_count) FILTER (day_offset BETWEEN -60 AND -30), 0) AS BIGINT) AS txn_count_30_60_days_before
    FROM around_first_use GROUP BY ALL
),
onboarded_any AS (SELECT actor_id, onb_date FROM onboarded),
delayed AS (
    SELECT a.* FROM adoptions a
    WHERE a.feature_name IS NOT NULL
      AND EXISTS (SELECT 1 FROM onboarded_any o WHERE o.actor_id = a.actor_id
                  AND a.feature_first_activity_date - o.onb_date >= 90)
),
offsets AS (
    SELECT d.actor_id, d.feature_name, d.feature_first_activity_date, t.txn_date,
           CAST(t.txn_date - d.feature_first_activity_date AS INTEGER) AS day_offset, CAST(t.txn_count AS BIGINT) AS txn_count
    FROM delayed d JOIN daily t ON t.actor_id = d.actor_id
    WHERE t.txn_date IS NOT NULL AND t.txn_date - d.feature_first_activity_date BETWEEN -90 AND 90
),
windowed AS (
    SELECT feature_name, CASE WHEN day_offset BETWEEN 61 AND 90 THEN 'M2' ELSE '-M2' END AS mx_months,
           actor_id, CAST(sum(txn_count) AS BIGINT) AS txn_count
    FROM offsets
    WHERE day_offset BETWEEN 61 AND 90 OR day_offset BETWEEN -90 AND -61
    GROUP BY 1, 2, 3
),
