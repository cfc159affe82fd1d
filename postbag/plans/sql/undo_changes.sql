WITH changes AS (
    SELECT DISTINCT * FROM account_changes WHERE op IN ('I', 'U', 'D')
), earliest AS (
    SELECT *, count(*) OVER (PARTITION BY account_id) AS undone FROM changes
    WHERE committed_at >= TIMESTAMPTZ '2025-03-15 00:00:00+00'
      AND committed_at < TIMESTAMPTZ '2025-03-22 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY lsn) = 1
)
SELECT account_id, holder, status, balance_cents, parent_id, notes, 0::BIGINT AS undone
FROM accounts_new ANTI JOIN earliest USING (account_id)
UNION ALL
SELECT account_id, before_holder, before_status, before_balance_cents, before_parent_id,
       before_notes, undone
FROM earliest WHERE op <> 'I'
