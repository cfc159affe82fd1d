WITH last_changes AS (
    SELECT * FROM account_changes
    WHERE op IN ('I', 'U', 'D') AND committed_at < TIMESTAMPTZ '2025-03-22 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY lsn DESC) = 1
), replica AS (
    SELECT * FROM accounts_old ANTI JOIN last_changes USING (account_id)
    UNION ALL
    SELECT account_id, after_holder, after_status, after_balance_cents, after_parent_id, after_notes
    FROM last_changes WHERE op <> 'D'
), drifted AS (
    SELECT coalesce(r.account_id, n.account_id) AS account_id,
           CASE WHEN r.account_id IS NULL THEN 'missing' WHEN n.account_id IS NULL THEN 'extra'
                ELSE 'differs' END AS drift,
           concat_ws(',',
               CASE WHEN r.holder IS DISTINCT FROM n.holder THEN 'holder' END,
               CASE WHEN r.status IS DISTINCT FROM n.status THEN 'status' END,
               CASE WHEN r.balance_cents IS DISTINCT FROM n.balance_cents THEN 'balance_cents' END,
               CASE WHEN r.parent_id IS DISTINCT FROM n.parent_id THEN 'parent_id' END,
               CASE WHEN r.notes IS DISTINCT FROM n.notes THEN 'notes' END
           ) AS unequal
    FROM replica r FULL JOIN accounts_new n ON r.account_id = n.account_id
    WHERE r IS DISTINCT FROM n
)
SELECT account_id, drift, CASE WHEN drift = 'differs' THEN unequal END AS differing_columns,
       lsn AS last_lsn
FROM drifted LEFT JOIN last_changes USING (account_id)
