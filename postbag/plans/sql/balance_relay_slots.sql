WITH first_copies AS (
    SELECT * FROM event_feed
    QUALIFY row_number() OVER (PARTITION BY producer, event_id ORDER BY feed_offset) = 1
), loads AS (
    SELECT producer, entity_id, count(*) AS events FROM first_copies GROUP BY producer, entity_id
), placed AS (
    SELECT *, (2 * sum(events) OVER (PARTITION BY producer ORDER BY entity_id) - events) * 16
              // (2 * sum(events) OVER (PARTITION BY producer)) AS share
    FROM loads
)
SELECT producer, (row_number() OVER (PARTITION BY producer ORDER BY share))::INT AS slot_no,
       min(entity_id) AS first_entity_id, max(entity_id) AS last_entity_id,
       count(*) AS entity_count, sum(events)::BIGINT AS event_count
FROM placed GROUP BY producer, share
