SELECT producer, entity_id, event_id, event_type, occurred_at, payload
FROM event_feed
QUALIFY row_number() OVER (PARTITION BY producer, entity_id ORDER BY event_id DESC, feed_offset) = 1
    AND NOT ends_with(event_type, '.deleted')
