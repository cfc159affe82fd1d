WITH changes AS (
    SELECT DISTINCT * FROM account_changes WHERE op IN ('I', 'U', 'D')
), states AS (
    SELECT *, 'I' AS op, NULL::BIGINT AS lsn, NULL::TIMESTAMPTZ AS committed_at FROM accounts_old
    UNION ALL
    SELECT account_id, after_holder, after_status, after_balance_cents, after_parent_id,
           after_notes, op, lsn, committed_at
    FROM changes
), effective AS (
    SELECT *, (op = 'D', holder, status, balance_cents, parent_id, notes) AS state FROM states
    QUALIFY op = 'D' OR state IS DISTINCT FROM
                        lag(state) OVER (PARTITION BY account_id ORDER BY lsn NULLS FIRST)
)
SELECT account_id, count(*) FILTER (op <> 'D') OVER account AS version_no,
       holder, status, balance_cents, parent_id, notes, committed_at AS valid_from,
       lead(committed_at) OVER account AS valid_to, valid_to IS NULL AS is_current
FROM effective
WINDOW account AS (PARTITION BY account_id ORDER BY lsn NULLS FIRST)
QUALIFY op <> 'D'
