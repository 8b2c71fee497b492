WITH e AS (
    SELECT DISTINCT event_id, user_id, event, "timestamp", CAST(timezone('UTC', "timestamp") AS DATE) AS day
    FROM app_events WHERE flow_name = 'pay' AND user_id IS NOT NULL
      AND event IN ('UpiNumberInitiateLink', 'UpiNumberLinked', 'UpiNumberUnlinked')
)
SELECT day,
       CAST(count(DISTINCT CASE WHEN event = 'UpiNumberInitiateLink' THEN user_id END) AS BIGINT) AS initiated_users,
       CAST(count(DISTINCT CASE WHEN event = 'UpiNumberLinked' THEN user_id END) AS BIGINT) AS linked_users,
       CAST(count(DISTINCT CASE WHEN event = 'UpiNumberUnlinked' THEN user_id END) AS BIGINT) AS unlinked_users,
       CAST(count(DISTINCT CASE WHEN event = 'UpiNumberLinked' AND EXISTS (
            SELECT 1 FROM e i WHERE i.user_id = e.user_id AND i.day = e.day AND i.event = 'UpiNumberInitiateLink'
              AND i."timestamp" <= e."timestamp") THEN user_id END) AS BIGINT) AS linked_after_initiate
FROM e GROUP BY day
