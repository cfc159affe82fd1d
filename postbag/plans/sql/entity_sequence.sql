WITH first_copies AS (
    SELECT * FROM event_feed
    QUALIFY row_number() OVER (PARTITION BY producer, event_id ORDER BY feed_offset) = 1
)
SELECT producer, event_id, entity_id, row_number() OVER entity AS seq,
       lag(event_id) OVER entity AS prev_event_id
FROM first_copies
WINDOW entity AS (PARTITION BY producer, entity_id ORDER BY event_id)
