SELECT producer,
       date_trunc('hour', occurred_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS row_count, count(DISTINCT event_id) AS event_count,
       count(*) FILTER (epoch_us(received_at) - epoch_us(occurred_at) > 600000000) AS late_rows,
       count(headers) AS header_rows
FROM event_feed GROUP BY ALL
