WITH first_copies AS (
    SELECT * FROM event_feed
    QUALIFY row_number() OVER (PARTITION BY producer, event_id ORDER BY feed_offset) = 1
), first_deliveries AS (
    SELECT producer, event_id, min(delivered_at) AS delivered_at FROM delivery_ledger GROUP BY ALL
), days AS (
    SELECT producer, (occurred_at AT TIME ZONE 'UTC')::DATE AS event_day,
           count(*) AS event_count, count(delivered_at) AS n,
           list_sort(list(epoch_us(delivered_at) - epoch_us(occurred_at))
                     FILTER (delivered_at IS NOT NULL)) AS lags
    FROM first_copies LEFT JOIN first_deliveries USING (producer, event_id) GROUP BY 1, 2
)
SELECT producer, event_day, event_count, n AS delivered_count, lags[(n + 1) // 2] AS p50_us,
       lags[(99 * n + 99) // 100] AS p99_us, lags[n] AS max_us
FROM days
