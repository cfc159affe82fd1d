WITH first_copies AS (
    SELECT * FROM event_feed
    QUALIFY row_number() OVER (PARTITION BY producer, event_id ORDER BY feed_offset) = 1
), first_deliveries AS (
    SELECT producer, event_id, min(delivered_at) AS delivered_at FROM delivery_ledger GROUP BY ALL
), marked AS (
    SELECT *, min(event_id) FILTER (delivered_at IS NULL)
                  OVER (PARTITION BY producer, entity_id) AS head
    FROM first_copies LEFT JOIN first_deliveries USING (producer, event_id)
)
SELECT producer, entity_id, event_id, event_type, occurred_at,
       count(*) FILTER (delivered_at IS NULL) OVER entity - 1 AS waiting_behind,
       count(delivered_at) FILTER (event_id > head) OVER entity AS delivered_ahead
FROM marked
WINDOW entity AS (PARTITION BY producer, entity_id)
QUALIFY event_id = head
