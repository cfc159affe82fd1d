WITH gaps AS (
    SELECT producer, lag(event_id) OVER (PARTITION BY producer ORDER BY event_id) + 1 AS gap_start,
           event_id - 1 AS gap_end
    FROM (SELECT DISTINCT producer, event_id FROM event_feed)
    QUALIFY gap_start <= gap_end
), hidden AS (
    SELECT g.producer, gap_start, count(DISTINCT event_id) AS ids
    FROM delivery_ledger d ASOF JOIN gaps g ON d.producer = g.producer AND event_id >= gap_start
    WHERE event_id <= gap_end GROUP BY ALL
)
SELECT producer, gap_start, gap_end, gap_end - gap_start + 1 AS missing_ids,
       coalesce(ids, 0) AS delivered_ids
FROM gaps LEFT JOIN hidden USING (producer, gap_start)
