WITH first_copies AS (
    SELECT * FROM event_feed
    QUALIFY row_number() OVER (PARTITION BY producer, event_id ORDER BY feed_offset) = 1
), first_deliveries AS (
    SELECT producer, event_id, min(delivered_at) AS delivered_at FROM delivery_ledger GROUP BY ALL
)
SELECT headers['trace_id'] AS trace_id, count(*) AS event_count,
       count(DISTINCT producer) AS producer_count,
       count(DISTINCT (producer, entity_id)) AS entity_count,
       min(occurred_at) AS first_at, max(occurred_at) AS last_at,
       count(*) FILTER (delivered_at IS NULL) AS pending_count
FROM first_copies LEFT JOIN first_deliveries USING (producer, event_id)
WHERE headers['trace_id'] <> '' GROUP BY ALL
