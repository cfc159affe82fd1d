WITH sent AS (
    SELECT run_id, producer, event_id, min(delivered_at) AS first_at
    FROM delivery_ledger GROUP BY ALL
), judged AS (
    SELECT run_id, first_at,
           EXISTS (SELECT 1 FROM delivery_ledger d
                   WHERE d.producer = s.producer AND d.event_id = s.event_id
                     AND d.run_id <> s.run_id AND d.delivered_at > s.first_at) AS again
    FROM sent s
)
SELECT run_id,
       CASE WHEN ended_at IS NULL THEN 'running' WHEN exit_code = 0 THEN 'clean'
            WHEN signalled_at IS NOT NULL THEN 'killed' ELSE 'crashed' END AS outcome,
       epoch_us(ended_at) - epoch_us(signalled_at) AS drain_us, count(first_at) AS delivered,
       count(*) FILTER (first_at > signalled_at) AS after_signal,
       count(*) FILTER (again) AS sent_again
FROM relay_runs LEFT JOIN judged USING (run_id) GROUP BY ALL
