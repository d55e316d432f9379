WITH changes AS (
    SELECT DISTINCT *, TRY_CAST(new_row AS JSON) AS payload
    FROM change_feed
    WHERE source_table = 'public.visits' AND op <> 'D'
      AND json_type(TRY_CAST(new_row AS JSON)) = 'OBJECT'
)
SELECT id, account_id, place_id, ts, status, amount, 'kept' AS origin
FROM src_visits
WHERE id NOT IN (SELECT row_id FROM changes)
UNION ALL
SELECT row_id, CAST(payload ->> 'account_id' AS BIGINT), CAST(payload ->> 'place_id' AS BIGINT),
       CAST(payload ->> 'ts' AS TIMESTAMP), payload ->> 'status',
       CAST(payload ->> 'amount' AS DECIMAL(12, 2)),
       if(row_id IN (SELECT id FROM src_visits), 'updated', 'inserted')
FROM changes
QUALIFY lsn = max(lsn) OVER (PARTITION BY row_id)
