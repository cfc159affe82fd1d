WITH outbox AS (
    SELECT 'billing' AS producer, * FROM billing_outbox
    UNION ALL BY NAME
    SELECT 'shipping' AS producer, * FROM shipping_outbox
), first_copies AS (
    SELECT * FROM event_feed
    QUALIFY row_number() OVER (PARTITION BY producer, event_id ORDER BY feed_offset) = 1
)
SELECT o.producer, id AS event_id, created_at,
       CASE WHEN e.event_id IS NOT NULL THEN 'differs'
            WHEN id < (SELECT max(f.event_id) FROM event_feed f WHERE f.producer = o.producer)
            THEN 'missed' ELSE 'waiting' END AS problem
FROM outbox o LEFT JOIN first_copies e ON e.producer = o.producer AND e.event_id = o.id
WHERE (aggregate_id, created_at, o.event_type, o.payload)
      IS DISTINCT FROM (entity_id, occurred_at, e.event_type, e.payload)
