WITH first_deliveries AS (
    SELECT producer, event_id, min(delivered_at) AS delivered_at FROM delivery_ledger GROUP BY ALL
), arrivals AS (
    SELECT producer, event_id, min(received_at) AS received_at FROM event_feed GROUP BY ALL
), moves AS (
    SELECT producer, received_at AS instant, 1 AS step FROM arrivals
    UNION ALL
    SELECT producer, greatest(received_at, delivered_at), -1
    FROM arrivals JOIN first_deliveries USING (producer, event_id)
), hourly AS (
    SELECT *, date_trunc('hour', instant AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start
    FROM moves
), levels AS (
    SELECT *, sum(step) OVER (PARTITION BY producer ORDER BY instant)::BIGINT AS level
    FROM (SELECT * FROM hourly
          UNION ALL
          SELECT DISTINCT producer, hour_start, 0, hour_start FROM hourly)
)
SELECT producer, hour_start, count(*) FILTER (step = 1) AS entered,
       count(*) FILTER (step = -1) AS cleared, arg_max(level, instant) AS backlog,
       max(level) AS peak_backlog
FROM levels GROUP BY ALL
