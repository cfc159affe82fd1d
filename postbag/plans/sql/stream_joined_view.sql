WITH last_changes AS (
    SELECT * FROM account_changes
    WHERE op IN ('I', 'U', 'D')
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY lsn DESC) = 1
), accounts AS (
    SELECT account_id, holder, status, parent_id
    FROM accounts_old ANTI JOIN last_changes USING (account_id)
    UNION ALL
    SELECT account_id, after_holder, after_status, after_parent_id FROM last_changes WHERE op <> 'D'
)
SELECT child.*, parent.account_id IS NOT NULL AS parent_found, parent.holder AS parent_holder,
       parent.status AS parent_status
FROM accounts child LEFT JOIN accounts parent ON child.parent_id = parent.account_id
