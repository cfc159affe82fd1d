WITH changes AS (
    SELECT DISTINCT * FROM account_changes WHERE op IN ('I', 'U', 'D')
), chained AS (
    SELECT c.*, lag(lsn) OVER account AS prev_lsn,
           coalesce(lag(op) OVER account <> 'D', o.account_id IS NOT NULL) AS present,
           coalesce(lag((after_holder, after_status, after_balance_cents, after_parent_id,
                         after_notes)) OVER account,
                    (holder, status, balance_cents, parent_id, notes)) AS prior
    FROM changes c LEFT JOIN accounts_old o ON o.account_id = c.account_id
    WINDOW account AS (PARTITION BY c.account_id ORDER BY lsn)
)
SELECT lsn, account_id, op,
       CASE WHEN op = 'I' THEN CASE WHEN present THEN 'insert_of_present' END
            WHEN NOT present THEN 'change_of_absent'
            WHEN prior IS DISTINCT FROM
                (before_holder, before_status, before_balance_cents, before_parent_id, before_notes)
            THEN 'before_mismatch' END AS problem,
       prev_lsn
FROM chained WHERE problem IS NOT NULL
