WITH events AS (
    FROM event_feed
    QUALIFY row_number() OVER (PARTITION BY producer, event_id ORDER BY feed_offset) = 1
), subscriptions AS (
    SELECT team, producer, list(event_type) AS opted_in
    FROM header_opt_in WHERE team IS NOT NULL GROUP BY team, producer
)
SELECT team, producer, event_id, entity_id, event_type, occurred_at, payload,
       CASE WHEN list_contains(opted_in, event_type) THEN coalesce(cardinality(headers), 0)::INT END
           AS header_count
FROM events JOIN subscriptions USING (producer)
