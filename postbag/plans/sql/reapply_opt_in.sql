WITH first_copies AS (
    SELECT * FROM event_feed
    QUALIFY row_number() OVER (PARTITION BY producer, event_id ORDER BY feed_offset) = 1
), listed AS (
    SELECT DISTINCT producer, event_type, true AS opted_in
    FROM header_opt_in WHERE event_type IS NOT NULL
), context_members AS (
    SELECT 'billing' AS producer, o.id, m.key AS name, m.value ->> '$' AS text
    FROM billing_outbox o,
         json_each(CASE WHEN json_type(try_cast(context AS JSON)) = 'OBJECT' THEN context END) m
    QUALIFY row_number() OVER (PARTITION BY o.id, m.key ORDER BY m.id DESC) = 1 AND m.type <> 'NULL'
), backfills AS (
    SELECT producer, id AS event_id, count(*) AS names,
           max(text) FILTER (name = 'trace_id') AS trace
    FROM context_members GROUP BY ALL
)
SELECT producer, event_id,
       CASE WHEN opted_in AND headers IS NULL THEN 'backfilled'
            WHEN opted_in IS NULL AND headers IS NOT NULL THEN 'stripped'
            ELSE 'kept' END AS header_fix,
       CASE WHEN opted_in THEN coalesce(cardinality(headers), names, 0) END::INT AS header_count,
       CASE WHEN opted_in THEN if(headers IS NULL, trace, headers['trace_id']) END AS trace_id
FROM first_copies
LEFT JOIN listed USING (producer, event_type)
LEFT JOIN backfills USING (producer, event_id)
