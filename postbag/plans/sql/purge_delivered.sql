WITH outbox AS (
    SELECT 'billing' AS producer, * FROM billing_outbox
    UNION ALL BY NAME
    SELECT 'shipping' AS producer, * FROM shipping_outbox
), first_deliveries AS (
    SELECT producer, event_id, min(delivered_at) AS delivered_at FROM delivery_ledger GROUP BY ALL
)
SELECT o.producer, id AS event_id, created_at, delivered_at AS first_delivered_at,
       CASE WHEN delivered_at < TIMESTAMPTZ '2025-03-27 00:00:00+00'
            THEN 'archive' ELSE 'outbox' END AS stored_in
FROM outbox o LEFT JOIN first_deliveries d ON d.producer = o.producer AND d.event_id = o.id
