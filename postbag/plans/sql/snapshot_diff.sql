SELECT coalesce(o.account_id, n.account_id) AS account_id,
       CASE WHEN o.account_id IS NULL THEN 'I' WHEN n.account_id IS NULL THEN 'D'
            ELSE 'U' END AS op,
       o.holder AS before_holder, o.status AS before_status,
       o.balance_cents AS before_balance_cents, o.parent_id AS before_parent_id,
       o.notes AS before_notes,
       n.holder AS after_holder, n.status AS after_status,
       n.balance_cents AS after_balance_cents, n.parent_id AS after_parent_id,
       n.notes AS after_notes
FROM accounts_old o FULL JOIN accounts_new n ON o.account_id = n.account_id
WHERE o IS DISTINCT FROM n
