WITH first_copies AS (
    SELECT * FROM event_feed
    QUALIFY row_number() OVER (PARTITION BY producer, event_id ORDER BY feed_offset) = 1
), changes AS (
    SELECT DISTINCT * FROM account_changes WHERE op IN ('I', 'U', 'D')
), changed AS (
    SELECT tx_id, account_id, op, count(*) AS n FROM changes GROUP BY ALL
), announced AS (
    SELECT tx_id, entity_id AS account_id,
           CASE event_type WHEN 'account.created' THEN 'I' WHEN 'account.updated' THEN 'U'
                           WHEN 'account.deleted' THEN 'D' END AS op,
           count(*) AS n
    FROM first_copies WHERE producer = 'billing' AND tx_id IS NOT NULL AND op IS NOT NULL
    GROUP BY ALL
)
SELECT tx_id, account_id, op, coalesce(c.n, 0) AS change_count, coalesce(a.n, 0) AS event_count,
       if(change_count > event_count, 'event_missing', 'change_missing') AS problem
FROM changed c FULL JOIN announced a USING (tx_id, account_id, op)
WHERE change_count <> event_count
