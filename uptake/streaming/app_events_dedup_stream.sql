WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, user_id NULLS FIRST, event NULLS FIRST,
                                 properties NULLS FIRST, "timestamp" NULLS FIRST, "date" NULLS FIRST, flow_name NULLS FIRST) AS rn
    FROM app_events
)
SELECT event_id, user_id, event, properties, "timestamp", "date", flow_name, received_at FROM ranked WHERE rn = 1
