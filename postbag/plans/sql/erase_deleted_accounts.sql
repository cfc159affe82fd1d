WITH gone AS (
    SELECT account_id FROM account_changes WHERE op IN ('I', 'U', 'D')
    GROUP BY account_id HAVING arg_max(op, lsn) = 'D'
), affected AS (
    SELECT event_id FROM event_feed WHERE producer = 'billing' AND entity_id IN (FROM gone)
    UNION
    SELECT id FROM billing_outbox WHERE aggregate_id IN (FROM gone)
), counted(table_name, row_key, values_erased) AS (
    SELECT 'accounts_old', account_id, list_count([holder, notes])
    FROM accounts_old SEMI JOIN gone USING (account_id)
    UNION
    SELECT 'accounts_new', account_id, list_count([holder, notes])
    FROM accounts_new SEMI JOIN gone USING (account_id)
    UNION
    SELECT 'account_export', row_no, list_count([holder, notes])
    FROM account_export SEMI JOIN gone USING (account_id)
    UNION
    SELECT 'account_changes', lsn,
           list_count([before_holder, before_notes, after_holder, after_notes])
    FROM account_changes SEMI JOIN gone USING (account_id)
    UNION
    SELECT 'event_feed', feed_offset,
           list_count([payload]) + coalesce(cardinality(headers) > 0, false)::INT
    FROM event_feed WHERE producer = 'billing' AND event_id IN (FROM affected)
    UNION
    SELECT 'billing_outbox', id, list_count([payload, context])
    FROM billing_outbox WHERE id IN (FROM affected)
)
SELECT table_name, row_key, values_erased::INT AS values_erased FROM counted WHERE values_erased > 0
