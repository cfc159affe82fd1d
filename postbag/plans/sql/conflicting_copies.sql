WITH copies AS (
    SELECT * REPLACE (list_sort(map_entries(headers)) AS headers) FROM event_feed
)
SELECT producer, event_id, count(DISTINCT feed_offset) AS copies,
       count(DISTINCT (entity_id, event_type, occurred_at, payload, headers)) AS variants,
       concat_ws(',',
           CASE WHEN count(DISTINCT [entity_id]) > 1 THEN 'entity_id' END,
           CASE WHEN count(DISTINCT [event_type]) > 1 THEN 'event_type' END,
           CASE WHEN count(DISTINCT [occurred_at]) > 1 THEN 'occurred_at' END,
           CASE WHEN count(DISTINCT [payload]) > 1 THEN 'payload' END,
           CASE WHEN count(DISTINCT [headers]) > 1 THEN 'headers' END
       ) AS differing_columns,
       min(feed_offset) AS first_offset, max(feed_offset) AS last_offset
FROM copies GROUP BY producer, event_id HAVING variants > 1
