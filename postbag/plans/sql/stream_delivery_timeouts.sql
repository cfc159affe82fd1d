WITH arrivals AS (
    SELECT producer, event_id, min(received_at) + INTERVAL 15 MINUTE AS due_at
    FROM event_feed GROUP BY ALL
), first_deliveries AS (
    SELECT producer, event_id, min(delivered_at) AS delivered_at FROM delivery_ledger GROUP BY ALL
)
SELECT producer, event_id, due_at, delivered_at,
       if(delivered_at IS NULL, 'overdue', 'late') AS alert
FROM arrivals LEFT JOIN first_deliveries USING (producer, event_id)
WHERE due_at < coalesce(delivered_at, (SELECT max(delivered_at) FROM delivery_ledger))
