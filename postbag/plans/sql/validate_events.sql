WITH first_copies AS (
    SELECT * FROM event_feed
    QUALIFY row_number() OVER (PARTITION BY producer, event_id ORDER BY feed_offset) = 1
), listed AS (
    SELECT DISTINCT producer, event_type, true AS opted_in
    FROM header_opt_in WHERE event_type IS NOT NULL
)
SELECT producer, event_id,
       replace(event_type, ' ', '') = '' AS blank_type,
       payload IS NOT NULL
           AND json_type(try_cast(payload AS JSON)) IS DISTINCT FROM 'OBJECT' AS bad_payload,
       epoch_us(occurred_at) - epoch_us(received_at) > 300000000 AS future_time,
       headers IS NOT NULL AND opted_in IS NULL AS unasked_headers,
       NOT (blank_type OR bad_payload OR future_time OR unasked_headers) AS is_valid
FROM first_copies LEFT JOIN listed USING (producer, event_type)
