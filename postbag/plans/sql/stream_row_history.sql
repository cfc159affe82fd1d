WITH changes AS (
    SELECT DISTINCT * FROM account_changes WHERE op IN ('I', 'U', 'D')
), states AS (
    SELECT account_id, status, balance_cents, 'I' AS op, NULL::BIGINT AS lsn,
           NULL::TIMESTAMPTZ AS committed_at
    FROM accounts_old
    UNION ALL
    SELECT account_id, after_status, after_balance_cents, op, lsn, committed_at FROM changes
)
SELECT account_id, count(*) FILTER (op <> 'D') OVER account AS version_no, status, balance_cents,
       lsn AS from_lsn, lead(lsn) OVER account AS to_lsn,
       committed_at AS valid_from, lead(committed_at) OVER account AS valid_to
FROM states
WINDOW account AS (PARTITION BY account_id ORDER BY lsn NULLS FIRST)
QUALIFY op <> 'D'
