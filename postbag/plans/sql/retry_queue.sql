WITH last_failures AS (
    SELECT *, count(*) OVER (PARTITION BY producer, event_id) AS failures
    FROM (SELECT DISTINCT * FROM send_failures)
    QUALIFY row_number()
        OVER (PARTITION BY producer, event_id ORDER BY failed_at DESC, failure_id DESC) = 1
)
SELECT producer, event_id, failures, failed_at AS last_failed_at, status_code AS last_status_code,
       if(failures < 5, 'retry', 'dead_letter') AS decision,
       failed_at + to_seconds([30, 60, 120, 240][failures]) AS next_try_at
FROM last_failures ANTI JOIN delivery_ledger USING (producer, event_id)
