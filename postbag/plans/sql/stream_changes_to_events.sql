WITH changes AS (
    SELECT DISTINCT * FROM account_changes WHERE op IN ('I', 'U', 'D')
), listed AS (
    SELECT DISTINCT producer, event_type, true AS opted_in
    FROM header_opt_in WHERE event_type IS NOT NULL
), announced AS (
    SELECT *, 'billing' AS producer,
           CASE op WHEN 'I' THEN 'account.created' WHEN 'U' THEN 'account.updated'
                   ELSE 'account.deleted' END AS event_type
    FROM changes
)
SELECT producer, lsn AS event_id, account_id AS entity_id, event_type, committed_at AS occurred_at,
       CASE WHEN op <> 'D' THEN json_object(
           'holder', after_holder, 'status', after_status, 'balance_cents', after_balance_cents,
           'parent_id', after_parent_id, 'notes', after_notes)::VARCHAR END AS payload,
       CASE WHEN opted_in THEN tx_id::VARCHAR END AS header_tx_id
FROM announced LEFT JOIN listed USING (producer, event_type)
