WITH changes AS (
    SELECT DISTINCT * FROM account_changes WHERE op IN ('I', 'U', 'D')
), effects AS (
    SELECT status, 1 AS sign, balance_cents FROM accounts_old
    UNION ALL
    SELECT before_status, -1, before_balance_cents FROM changes WHERE op <> 'I'
    UNION ALL
    SELECT after_status, 1, after_balance_cents FROM changes WHERE op <> 'D'
)
SELECT status, sum(sign)::BIGINT AS account_count,
       sum(sign * coalesce(balance_cents, 0)::HUGEINT)::BIGINT AS balance_cents
FROM effects GROUP BY status
