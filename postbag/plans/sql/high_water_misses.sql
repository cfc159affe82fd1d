WITH first_deliveries AS (
    SELECT producer, event_id, min(delivered_at) AS delivered_at FROM delivery_ledger GROUP BY ALL
), marked AS (
    SELECT producer, event_id, feed_offset,
           min(feed_offset) OVER (PARTITION BY producer, event_id) AS first_offset,
           max(event_id) OVER (PARTITION BY producer ORDER BY feed_offset
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
    FROM (SELECT DISTINCT producer, event_id, feed_offset FROM event_feed)
)
SELECT producer, event_id, feed_offset, high_water, delivered_at IS NOT NULL AS delivered
FROM marked LEFT JOIN first_deliveries USING (producer, event_id)
WHERE feed_offset = first_offset AND event_id < high_water
