WITH first_copies AS (
    SELECT * FROM event_feed
    QUALIFY row_number() OVER (PARTITION BY producer, event_id ORDER BY feed_offset) = 1
), listed AS (
    SELECT DISTINCT producer, event_type, true AS opted_in
    FROM header_opt_in WHERE event_type IS NOT NULL
), judged AS (
    SELECT producer, event_type, event_id, headers, received_at, opted_in IS NOT NULL AS is_listed,
           event_id IS NOT NULL AND (headers IS NULL) = is_listed AS violates
    FROM first_copies FULL JOIN listed USING (producer, event_type)
)
SELECT producer, event_type, is_listed AS opted_in,
       count(event_id) FILTER (headers IS NULL) AS null_headers,
       count(*) FILTER (cardinality(headers) = 0) AS empty_headers,
       count(*) FILTER (cardinality(headers) > 0) AS filled_headers,
       count(*) FILTER (violates) AS violations,
       max(received_at) FILTER (violates) AS last_violation_at
FROM judged GROUP BY ALL
