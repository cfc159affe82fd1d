WITH RECURSIVE descent AS (
    SELECT account_id, if(parent_id IS NULL, 'loadable', 'orphan') AS outcome,
           CASE WHEN parent_id IS NULL THEN 0::BIGINT END AS wave, parent_id AS missing_id
    FROM accounts_new
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT account_id FROM accounts_new)
    UNION ALL
    SELECT child.account_id, outcome, wave + 1, missing_id
    FROM descent JOIN accounts_new child ON child.parent_id = descent.account_id
)
SELECT account_id, coalesce(outcome, 'cycle') AS outcome, wave, missing_id
FROM accounts_new LEFT JOIN descent USING (account_id)
