WITH spans AS (
    SELECT slot_id, started_at,
           coalesce(ended_at, TIMESTAMPTZ '2025-03-28 12:00:00+00') AS stopped_at
    FROM relay_runs WHERE stopped_at > started_at
), pieces AS (
    SELECT slot_id, instant, lead(instant) OVER (PARTITION BY slot_id ORDER BY instant) AS until
    FROM (SELECT slot_id, started_at AS instant FROM spans
          UNION SELECT slot_id, stopped_at FROM spans)
    QUALIFY until IS NOT NULL
), counted AS (
    SELECT *, (SELECT count(*) FROM spans s
               WHERE s.slot_id = p.slot_id AND started_at <= instant AND instant < stopped_at)
              AS writers
    FROM pieces p
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY slot_id ORDER BY instant)
              - row_number() OVER (PARTITION BY slot_id, least(writers, 2) ORDER BY instant)
              AS island
    FROM counted
)
SELECT slot_id, min(instant) AS period_start, max(until) AS period_end,
       if(writers = 0, 'gap', 'overlap') AS problem, max(writers) AS peak_writers
FROM islands WHERE writers <> 1 GROUP BY slot_id, problem, island
