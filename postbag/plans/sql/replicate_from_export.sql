WITH candidates AS (
    SELECT account_id, holder, status, balance_cents, parent_id, notes, read_lsn AS last_lsn,
           row_no, false AS deleted
    FROM account_export WHERE account_id IS NOT NULL
    UNION ALL
    SELECT account_id, after_holder, after_status, after_balance_cents, after_parent_id,
           after_notes, lsn, NULL, op = 'D'
    FROM account_changes
    WHERE op IN ('I', 'U', 'D') AND coalesce(lsn > (SELECT min(read_lsn) FROM account_export), true)
)
SELECT account_id, holder, status, balance_cents, parent_id, notes, last_lsn
FROM candidates
QUALIFY NOT deleted
    AND row_number() OVER (PARTITION BY account_id ORDER BY last_lsn DESC, row_no DESC) = 1
