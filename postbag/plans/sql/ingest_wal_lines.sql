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
), timed AS (
    SELECT *, CASE WHEN regexp_full_match(
                       doc ->> 'at', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
                   THEN try_cast(doc ->> 'at' AS TIMESTAMPTZ) END AS committed_at
    FROM typed
), sound AS (
    SELECT *, if(line_no = min(line_no) OVER (PARTITION BY lsn), 'accepted', 'repeat') AS verdict
    FROM timed
    WHERE lsn IS NOT NULL AND row_id IS NOT NULL AND table_name <> '' AND committed_at IS NOT NULL
      AND (op = 'D' OR op IN ('I', 'U') AND json_type(doc, 'row') = 'OBJECT')
)
SELECT line_no,
       CASE WHEN coalesce(replace(t.line, ' ', ''), '') = '' THEN 'blank'
            WHEN t.doc IS NULL THEN 'malformed' WHEN t.op = 'H' THEN 'heartbeat'
            ELSE coalesce(s.verdict, 'invalid') END AS verdict,
       s.lsn, s.table_name, s.op, s.row_id, s.committed_at
FROM typed t LEFT JOIN sound s USING (line_no)
