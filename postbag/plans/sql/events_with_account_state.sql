WITH first_copies AS (
    SELECT * FROM event_feed
    QUALIFY row_number() OVER (PARTITION BY producer, event_id ORDER BY feed_offset) = 1
), changes AS (
    SELECT DISTINCT * FROM account_changes WHERE op IN ('I', 'U', 'D')
), reached AS (
    SELECT DISTINCT account_id, committed_at,
           max(lsn) OVER (PARTITION BY account_id ORDER BY committed_at) AS state_lsn
    FROM changes
)
SELECT event_id, entity_id AS account_id, occurred_at,
       coalesce(op <> 'D', o.account_id IS NOT NULL) AS account_exists,
       CASE WHEN op IS NULL THEN o.status WHEN op <> 'D' THEN after_status END AS status,
       CASE WHEN op IS NULL THEN o.balance_cents
            WHEN op <> 'D' THEN after_balance_cents END AS balance_cents,
       state_lsn
FROM first_copies e
ASOF LEFT JOIN reached r ON r.account_id = e.entity_id AND e.occurred_at >= r.committed_at
LEFT JOIN changes c ON c.lsn = state_lsn
LEFT JOIN accounts_old o ON o.account_id = e.entity_id
WHERE producer = 'billing'
