WITH traced AS (
    SELECT producer, event_id, event_type, headers['cause'] AS cause,
           nullif(headers['trace_id'], '') AS trace
    FROM event_feed
    QUALIFY row_number() OVER (PARTITION BY producer, event_id ORDER BY feed_offset) = 1
)
SELECT c.producer AS cause_producer, c.event_type AS cause_type, e.producer, e.event_type,
       count(*) AS event_count, count(*) FILTER (e.trace = c.trace) AS trace_kept,
       count(*) FILTER (e.trace <> c.trace) AS trace_changed,
       count(*) FILTER (e.trace IS NULL AND c.trace IS NOT NULL) AS trace_lost,
       count(*) FILTER (c.trace IS NULL) AS cause_untraced
FROM traced e LEFT JOIN traced c ON e.cause = c.producer || ':' || c.event_id
WHERE e.cause IS NOT NULL GROUP BY ALL
