WITH states AS (
    SELECT *, 'I' AS op, NULL::BIGINT AS lsn, NULL::TIMESTAMPTZ AS committed_at FROM accounts_old
    UNION ALL
    SELECT account_id, after_holder, after_status, after_balance_cents, after_parent_id,
           after_notes, op, lsn, committed_at
    FROM account_changes WHERE op IN ('I', 'U', 'D')
), asked AS (
    SELECT *, unnest([TIMESTAMPTZ '2025-03-05 00:00:00+00', TIMESTAMPTZ '2025-03-12 00:00:00+00',
                      TIMESTAMPTZ '2025-03-19 00:00:00+00', TIMESTAMPTZ '2025-03-26 00:00:00+00'])
              AS as_of
    FROM states
)
SELECT as_of, account_id, holder, status, balance_cents, parent_id, notes
FROM asked WHERE lsn IS NULL OR committed_at <= as_of
QUALIFY row_number() OVER (PARTITION BY as_of, account_id ORDER BY lsn DESC NULLS LAST) = 1
    AND op <> 'D'
