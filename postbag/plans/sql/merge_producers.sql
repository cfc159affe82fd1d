WITH outbox AS (
    SELECT 'billing' AS producer, * FROM billing_outbox
    UNION ALL BY NAME
    SELECT 'shipping' AS producer, * FROM shipping_outbox
)
SELECT producer, id, aggregate_id, event_type, created_at, payload, context, depot FROM outbox
