WITH exported AS (
    SELECT * FROM account_export WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY read_lsn DESC, row_no DESC) = 1
), logged AS (
    SELECT * FROM account_changes
    WHERE op IN ('I', 'U', 'D') AND coalesce(lsn > (SELECT min(read_lsn) FROM account_export), true)
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY lsn DESC) = 1
), paired AS (
    SELECT *, coalesce(lsn > read_lsn, read_lsn IS NULL) AS log_wins
    FROM exported FULL JOIN logged USING (account_id)
)
SELECT account_id, holder, status, balance_cents, parent_id, notes, 'export' AS origin,
       read_lsn AS as_of_lsn
FROM paired WHERE NOT log_wins
UNION ALL
SELECT account_id, after_holder, after_status, after_balance_cents, after_parent_id, after_notes,
       'log', lsn
FROM paired WHERE log_wins AND op <> 'D'
