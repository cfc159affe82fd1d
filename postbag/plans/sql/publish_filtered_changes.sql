WITH judged AS (
    SELECT DISTINCT *, op <> 'I' AND before_status IS NOT DISTINCT FROM 'active' AS seen_before,
           op <> 'D' AND after_status IS NOT DISTINCT FROM 'active' AS seen_after
    FROM account_changes WHERE op IN ('I', 'U', 'D')
)
SELECT account_id, lsn,
       CASE WHEN NOT seen_before THEN 'I' WHEN NOT seen_after THEN 'D' ELSE 'U' END AS op,
       tx_id, count(*) OVER (PARTITION BY tx_id) AS tx_size,
       CASE WHEN seen_after THEN after_balance_cents END AS balance_cents,
       CASE WHEN seen_after THEN after_parent_id END AS parent_id
FROM judged
WHERE seen_before <> seen_after
   OR seen_after AND (before_balance_cents IS DISTINCT FROM after_balance_cents
                      OR before_parent_id IS DISTINCT FROM after_parent_id)
UNION ALL
SELECT account_id, NULL, 'R', NULL, NULL, balance_cents, parent_id
FROM accounts_old WHERE status = 'active'
