SELECT n.*,
       CASE WHEN o.account_id IS NULL THEN 'I' WHEN o IS DISTINCT FROM n THEN 'U' END AS last_op
FROM accounts_new n LEFT JOIN accounts_old o ON o.account_id = n.account_id
