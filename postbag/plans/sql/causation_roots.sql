WITH RECURSIVE first_copies AS (
    SELECT * FROM event_feed
    QUALIFY row_number() OVER (PARTITION BY producer, event_id ORDER BY feed_offset) = 1
), named AS (
    SELECT producer, event_id, producer || ':' || event_id AS name, headers['cause'] AS cause
    FROM first_copies
), descent AS (
    SELECT name, if(cause IS NULL, 'rooted', 'broken') AS outcome, producer AS root_producer,
           event_id AS root_event_id, 0::BIGINT AS depth
    FROM named WHERE cause IS NULL OR cause NOT IN (SELECT name FROM named)
    UNION ALL
    SELECT child.name, outcome, root_producer, root_event_id, depth + 1
    FROM descent JOIN named child ON child.cause = descent.name
)
SELECT producer, event_id, coalesce(outcome, 'cycle') AS outcome, root_producer, root_event_id,
       depth
FROM named LEFT JOIN descent USING (name)
