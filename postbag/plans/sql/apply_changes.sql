WITH last_changes AS (
    SELECT * FROM account_changes
    WHERE op IN ('I', 'U', 'D')
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY lsn DESC) = 1
)
SELECT account_id, holder, status, balance_cents, parent_id, notes
FROM accounts_old ANTI JOIN last_changes USING (account_id)
UNION ALL
SELECT account_id, after_holder, after_status, after_balance_cents, after_parent_id, after_notes
FROM last_changes WHERE op <> 'D'
