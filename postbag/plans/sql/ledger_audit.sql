SELECT producer, event_id,
       CASE WHEN in_feed IS NULL THEN 'unknown'
            WHEN count(delivered_at) = 0 THEN 'undelivered'
            WHEN count(delivered_at) > 1 THEN 'repeated' END AS problem,
       count(delivered_at) AS deliveries, count(DISTINCT run_id) AS run_count,
       min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at
FROM (SELECT DISTINCT producer, event_id, true AS in_feed FROM event_feed)
FULL JOIN (SELECT DISTINCT * FROM delivery_ledger) USING (producer, event_id)
GROUP BY producer, event_id, in_feed HAVING problem IS NOT NULL
