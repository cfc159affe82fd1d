WITH objects AS (
    SELECT *, CASE WHEN json_type(try_cast(line AS JSON)) = 'OBJECT' THEN line END AS doc
    FROM wal_lines
), typed AS (
    SELECT *, doc ->> 'op' AS op,
           CASE WHEN json_type(doc, 'table') = 'VARCHAR' THEN doc ->> 'table' END AS table_name,
           CASE WHEN json_type(doc, 'lsn') LIKE '%BIGINT'
                THEN try_cast(doc ->> 'lsn' AS BIGINT) END AS lsn,
           CASE WHEN json_type(doc, 'id') LIKE '%BIGINT'
                THEN try_cast(doc ->> 'id' AS BIGINT) END AS row_id
    FROM objects
), changes AS (
    SELECT row_id, lsn, op, CASE WHEN op <> 'D' THEN json_extract(doc, 'row') END AS members
    FROM typed
    WHERE lsn IS NOT NULL AND row_id IS NOT NULL AND table_name = 'crates'
      AND (op = 'D' OR op IN ('I', 'U') AND json_type(doc, 'row') = 'OBJECT')
    QUALIFY line_no = min(line_no) OVER (PARTITION BY lsn)
), since_reset AS (
    SELECT * FROM changes
    QUALIFY coalesce(lsn >= max(lsn) FILTER (op <> 'U') OVER (PARTITION BY row_id), true)
), folded AS (
    SELECT row_id, max(lsn) AS last_lsn,
           arg_max(members, lsn) FILTER (json_exists(members, 'state')) AS with_state,
           arg_max(members, lsn) FILTER (json_exists(members, 'weight_g')) AS with_weight_g,
           arg_max(members, lsn) FILTER (json_exists(members, 'note')) AS with_note,
           arg_max(members, lsn) FILTER (json_exists(members, 'fragile')) AS with_fragile
    FROM since_reset GROUP BY row_id HAVING arg_max(op, lsn) <> 'D'
)
SELECT row_id AS crate_id,
       CASE WHEN json_type(with_state, 'state') = 'VARCHAR'
            THEN with_state ->> 'state' END AS state,
       CASE WHEN json_type(with_weight_g, 'weight_g') LIKE '%BIGINT'
            THEN try_cast(with_weight_g ->> 'weight_g' AS BIGINT) END AS weight_g,
       CASE WHEN json_type(with_note, 'note') = 'VARCHAR' THEN with_note ->> 'note' END AS note,
       CASE WHEN json_type(with_fragile, 'fragile') = 'BOOLEAN'
            THEN (with_fragile ->> 'fragile') = 'true' END AS fragile,
       last_lsn
FROM folded
