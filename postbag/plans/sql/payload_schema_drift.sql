WITH first_copies AS (
    SELECT * FROM event_feed
    QUALIFY row_number() OVER (PARTITION BY producer, event_id ORDER BY feed_offset) = 1
), fields AS (
    SELECT producer, event_type, received_at, m.key AS field_name,
           CASE WHEN m.type = 'VARCHAR' THEN 'string'
                WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(m.type) END AS json_type
    FROM first_copies,
         json_each(CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END) m
    QUALIFY row_number() OVER (PARTITION BY producer, event_id, m.key ORDER BY m.id DESC) = 1
)
SELECT producer, event_type, field_name, json_type, count(*) AS event_count,
       min(received_at) AS first_seen, max(received_at) AS last_seen,
       count(nullif(json_type, 'null'))
           OVER (PARTITION BY producer, event_type, field_name) > 1 AS type_conflict
FROM fields GROUP BY producer, event_type, field_name, json_type
