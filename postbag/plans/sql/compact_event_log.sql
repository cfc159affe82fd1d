WITH first_copies AS (
    SELECT * FROM event_feed
    QUALIFY row_number() OVER (PARTITION BY producer, event_id ORDER BY feed_offset) = 1
), aged AS (
    SELECT *, received_at >= TIMESTAMPTZ '2025-03-22 00:00:00+00' AS recent FROM first_copies
)
SELECT producer, event_id, entity_id, event_type, occurred_at, payload,
       CASE WHEN recent THEN 'recent'
            WHEN event_id < max(event_id) OVER entity THEN NULL
            WHEN NOT ends_with(event_type, '.deleted') THEN 'latest'
            WHEN bool_or(recent) OVER entity THEN 'tombstone' END AS kept_as
FROM aged
WINDOW entity AS (PARTITION BY producer, entity_id)
QUALIFY kept_as IS NOT NULL
