WITH changes AS (
    SELECT DISTINCT *, TRY_CAST(new_row AS JSON) AS payload
    FROM change_feed
    WHERE source_table = 'public.visits'
      AND (op = 'D' OR json_type(TRY_CAST(new_row AS JSON)) = 'OBJECT')
),
log AS (
    SELECT id, 0 AS lsn, 'I' AS op, amount, true AS early FROM src_visits
    UNION ALL
    SELECT row_id, lsn, op, if(op = 'D', NULL, CAST(payload ->> 'amount' AS DECIMAL(12, 2))),
           received_at < TIMESTAMP '2024-03-15'
    FROM changes
),
stages AS (
    SELECT 'stopped' AS stage, * FROM log WHERE early
    UNION ALL
    SELECT 'resumed', * FROM log
)
SELECT stage, id, count(*) OVER same_id AS versions, lsn AS _version,
       CAST(op = 'D' AS TINYINT) AS _is_deleted, amount
FROM stages
WINDOW same_id AS (PARTITION BY stage, id)
QUALIFY lsn = max(lsn) OVER same_id
