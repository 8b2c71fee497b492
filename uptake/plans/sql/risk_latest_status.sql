WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY actor_id ORDER BY updated_at_ist DESC NULLS LAST,
                                 risk_status DESC NULLS LAST, latest_risk_blocked_date DESC NULLS LAST) AS rn
    FROM risk_indicators
)
SELECT actor_id, risk_status, latest_risk_blocked_date, updated_at_ist FROM r WHERE rn = 1
