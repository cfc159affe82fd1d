WITH changes AS (
    SELECT DISTINCT * FROM account_changes WHERE op IN ('I', 'U', 'D')
), cells AS (
    SELECT lsn, account_id, op, committed_at,
           unnest(['holder', 'status', 'balance_cents', 'parent_id', 'notes']) AS column_name,
           unnest([before_holder, before_status, before_balance_cents::VARCHAR,
                   before_parent_id::VARCHAR, before_notes]) AS old_text,
           unnest([after_holder, after_status, after_balance_cents::VARCHAR,
                   after_parent_id::VARCHAR, after_notes]) AS new_text
    FROM changes
)
SELECT lsn, column_name, account_id, op, committed_at,
       CASE WHEN op <> 'I' THEN old_text END AS old_value,
       CASE WHEN op <> 'D' THEN new_text END AS new_value
FROM cells WHERE old_value IS DISTINCT FROM new_value
