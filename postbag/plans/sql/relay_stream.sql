SELECT producer, event_id, entity_id, event_type, occurred_at, payload,
       cardinality(headers)::INT AS header_count, feed_offset
FROM event_feed
QUALIFY row_number() OVER (PARTITION BY producer, event_id ORDER BY feed_offset) = 1
