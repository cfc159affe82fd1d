WITH first_copies AS (
    SELECT * FROM event_feed
    QUALIFY row_number() OVER (PARTITION BY producer, event_id ORDER BY feed_offset) = 1
), first_deliveries AS (
    SELECT producer, event_id, min(delivered_at) AS delivered_at FROM delivery_ledger GROUP BY ALL
), compared AS (
    SELECT producer, event_id, entity_id, delivered_at,
           min({'sent': delivered_at, 'id': event_id})
               OVER (PARTITION BY producer, entity_id ORDER BY event_id
                     ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later
    FROM first_copies JOIN first_deliveries USING (producer, event_id)
)
SELECT producer, event_id, entity_id, delivered_at, later.id AS overtaken_by,
       later.sent AS overtaken_at
FROM compared WHERE later.sent < delivered_at
