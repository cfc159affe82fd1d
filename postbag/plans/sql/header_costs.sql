WITH first_copies AS (
    SELECT * FROM event_feed
    QUALIFY row_number() OVER (PARTITION BY producer, event_id ORDER BY feed_offset) = 1
), payloads AS (
    SELECT producer, event_type, coalesce(sum(strlen(payload)), 0) AS payload_bytes
    FROM first_copies GROUP BY producer, event_type
), named AS (
    SELECT producer, event_type, entry.key AS header_name, count(*) AS event_count,
           count(*) FILTER (coalesce(entry.value, '') = '') AS empty_values,
           sum(strlen(concat(entry.key, entry.value)))::BIGINT AS header_bytes
    FROM (SELECT producer, event_type, unnest(map_entries(headers)) AS entry FROM first_copies)
    GROUP BY producer, event_type, header_name
)
SELECT named.*,
       (payload_bytes + sum(header_bytes) OVER (PARTITION BY producer, event_type))::BIGINT
           AS total_bytes
FROM named JOIN payloads USING (producer, event_type)
