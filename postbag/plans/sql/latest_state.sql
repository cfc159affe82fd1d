WITH first_copies AS (
    SELECT * FROM event_feed
    QUALIFY row_number() OVER (PARTITION BY producer, event_id ORDER BY feed_offset) = 1
)
SELECT producer, entity_id, event_id, event_type, occurred_at, payload
FROM first_copies
QUALIFY event_id = max(event_id) OVER (PARTITION BY producer, entity_id)
    AND NOT ends_with(event_type, '.deleted')
