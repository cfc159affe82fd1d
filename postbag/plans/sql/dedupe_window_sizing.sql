WITH copies AS (
    SELECT *, row_number() OVER event = 1 AS is_first, first(received_at) OVER event AS first_at
    FROM (SELECT DISTINCT producer, event_id, feed_offset, occurred_at, received_at FROM event_feed)
    WINDOW event AS (PARTITION BY producer, event_id ORDER BY feed_offset)
), tried AS (
    SELECT *, unnest([60, 600, 3600, 86400, 604800]::BIGINT[]) AS window_s FROM copies
)
SELECT producer, window_s, count(*) FILTER (is_first) AS event_count,
       count(*) FILTER (is_first AND received_at > occurred_at + to_seconds(window_s))
           AS late_events,
       count(*) FILTER (NOT is_first) AS repeats,
       count(*) FILTER (NOT is_first AND received_at > first_at + to_seconds(window_s))
           AS missed_repeats_at_most
FROM tried GROUP BY producer, window_s
