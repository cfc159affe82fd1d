WITH changes AS (
    SELECT DISTINCT * FROM account_changes WHERE op IN ('I', 'U', 'D')
), spans AS (
    SELECT account_id, min(lsn) AS first_lsn, max(lsn) AS last_lsn, count(*) AS change_count
    FROM changes GROUP BY ALL
), net AS (
    SELECT s.account_id,
           CASE WHEN f.lsn IS NULL THEN 'I' WHEN l.lsn IS NULL THEN 'D' ELSE 'U' END AS op,
           last_lsn, change_count, f.before_holder, f.before_status, f.before_balance_cents,
           f.before_parent_id, f.before_notes, l.after_holder, l.after_status,
           l.after_balance_cents, l.after_parent_id, l.after_notes
    FROM spans s
    LEFT JOIN changes f ON f.lsn = first_lsn AND f.op <> 'I'
    LEFT JOIN changes l ON l.lsn = last_lsn AND l.op <> 'D'
    WHERE f.lsn IS NOT NULL OR l.lsn IS NOT NULL
)
SELECT * FROM net
WHERE op <> 'U'
   OR (before_holder, before_status, before_balance_cents, before_parent_id, before_notes)
      IS DISTINCT FROM
      (after_holder, after_status, after_balance_cents, after_parent_id, after_notes)
