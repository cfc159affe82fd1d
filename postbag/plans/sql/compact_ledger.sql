SELECT producer, event_id, event_id // 1000000 AS id_block, delivered_at, run_id,
       count(*) OVER (PARTITION BY producer, event_id) AS source_rows
FROM delivery_ledger
QUALIFY row_number()
    OVER (PARTITION BY producer, event_id ORDER BY delivered_at, run_id NULLS LAST) = 1
