WITH first_copies AS (
    SELECT * FROM event_feed
    QUALIFY row_number() OVER (PARTITION BY producer, event_id ORDER BY feed_offset) = 1
)
SELECT producer, event_id, entity_id, event_type, occurred_at, payload
FROM first_copies ANTI JOIN delivery_ledger USING (producer, event_id)
