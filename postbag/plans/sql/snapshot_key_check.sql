SELECT if(account_id IS NULL, 'null_key', 'repeated_key') AS problem, account_id,
       count(*) AS row_count,
       count(DISTINCT (holder, status, balance_cents, parent_id, notes)) AS variants,
       min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM account_export GROUP BY account_id HAVING account_id IS NULL OR count(*) > 1
