WITH first_copies AS (
    SELECT * FROM event_feed
    QUALIFY row_number() OVER (PARTITION BY producer, event_id ORDER BY feed_offset) = 1
), first_deliveries AS (
    SELECT producer, event_id, min(delivered_at) AS delivered_at FROM delivery_ledger GROUP BY ALL
), delivered AS (
    SELECT *, delivered_at >= TIMESTAMPTZ '2025-03-10 00:00:00+00'
              AND delivered_at < TIMESTAMPTZ '2025-03-12 00:00:00+00' AS was_lost
    FROM first_copies JOIN first_deliveries USING (producer, event_id)
), replayed AS (
    SELECT * FROM delivered
    QUALIFY bool_or(was_lost) OVER (PARTITION BY producer, entity_id ORDER BY event_id)
)
SELECT producer, event_id, entity_id, event_type, occurred_at, payload, was_lost,
       row_number() OVER (PARTITION BY producer, entity_id ORDER BY event_id) AS replay_seq
FROM replayed
