WITH changes AS (
    SELECT DISTINCT *, TRY_CAST(new_row AS JSON) AS payload
    FROM change_feed
    WHERE source_table = 'public.visits'
      AND (op = 'D' OR json_type(TRY_CAST(new_row AS JSON)) = 'OBJECT')
),
log AS (
    SELECT id, 0 AS lsn, 'I' AS op, ts, amount, NULL AS channel FROM src_visits
    UNION ALL
    SELECT row_id, lsn, op, CAST(payload ->> 'ts' AS TIMESTAMP),
           CAST(payload ->> 'amount' AS DECIMAL(12, 2)), payload ->> 'channel'
    FROM changes
)
SELECT id, ts, amount, channel, lsn AS _version
FROM log
QUALIFY lsn = max(lsn) OVER (PARTITION BY id) AND op <> 'D'
