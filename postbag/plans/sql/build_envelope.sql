WITH outbox AS (
    SELECT 'billing' AS producer, * FROM billing_outbox
    UNION ALL BY NAME
    SELECT 'shipping' AS producer, * FROM shipping_outbox
), listed AS (
    SELECT DISTINCT producer, event_type, true AS opted_in
    FROM header_opt_in WHERE event_type IS NOT NULL
), context_members AS (
    SELECT 'billing' AS producer, o.id, m.key AS name, m.value ->> '$' AS text
    FROM billing_outbox o,
         json_each(CASE WHEN json_type(try_cast(context AS JSON)) = 'OBJECT' THEN context END) m
    QUALIFY row_number() OVER (PARTITION BY o.id, m.key ORDER BY m.id DESC) = 1 AND m.type <> 'NULL'
), headers AS (
    SELECT producer, id, string_agg(name || '=' || text, ';' ORDER BY name) AS joined
    FROM context_members GROUP BY ALL
)
SELECT producer, id AS event_id, aggregate_id AS entity_id, event_type, created_at AS occurred_at,
       payload, CASE WHEN opted_in THEN coalesce(joined, '') END AS header_text
FROM outbox LEFT JOIN listed USING (producer, event_type) LEFT JOIN headers USING (producer, id)
