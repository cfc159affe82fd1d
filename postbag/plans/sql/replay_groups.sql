WITH RECURSIVE touches AS (
    SELECT (committed_at AT TIME ZONE 'UTC')::DATE AS commit_day, tx_id, account_id, min(lsn) AS lsn
    FROM account_changes WHERE op IN ('I', 'U', 'D') GROUP BY ALL
), spokes AS (
    SELECT commit_day, tx_id, min(tx_id) OVER (PARTITION BY commit_day, account_id) AS other
    FROM touches
), links AS (
    SELECT * FROM spokes UNION SELECT commit_day, other, tx_id FROM spokes
), reach AS (
    -- A group's lowest transaction has no lower neighbour, so only such ones need to spread.
    SELECT commit_day, tx_id, tx_id AS origin FROM links GROUP BY ALL HAVING min(other) = tx_id
    UNION
    SELECT commit_day, other, origin FROM reach JOIN links USING (commit_day, tx_id)
    WHERE other > origin
), grouped AS (
    SELECT commit_day, tx_id, min(origin) AS group_id, min(lsn) AS first_lsn
    FROM reach JOIN touches USING (commit_day, tx_id) GROUP BY ALL
)
SELECT commit_day, tx_id, group_id, count(*) OVER (PARTITION BY commit_day, group_id) AS group_size,
       row_number() OVER (PARTITION BY commit_day, group_id ORDER BY first_lsn) AS replay_seq
FROM grouped
