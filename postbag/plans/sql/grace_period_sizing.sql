WITH drains AS (
    SELECT producer, coalesce(ended_at, TIMESTAMPTZ '2025-03-28 12:00:00+00') AS seen_until,
           ceil((epoch_us(seen_until) - epoch_us(signalled_at)) / 1e6)::BIGINT AS needed_s,
           coalesce(ended_at IS NOT NULL AND exit_code = 0, false) AS is_clean
    FROM relay_runs WHERE seen_until >= signalled_at
), per_second AS (
    SELECT producer, needed_s AS grace_s,
           count(*) FILTER (is_clean) AS clean, count(*) FILTER (NOT is_clean) AS cut_off
    FROM drains GROUP BY producer, grace_s
), at_risk AS (
    SELECT *, (SELECT count(*) FROM drains d WHERE d.producer = s.producer AND needed_s >= grace_s)
              AS draining
    FROM per_second s
)
SELECT *, round(1 - product(1 - clean / draining) OVER (PARTITION BY producer ORDER BY grace_s), 9)
          AS clean_share
FROM at_risk
