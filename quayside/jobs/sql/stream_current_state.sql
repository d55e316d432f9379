WITH changes AS (
    SELECT DISTINCT *, TRY_CAST(new_row AS JSON) AS payload
    FROM change_feed
    WHERE (op = 'D' OR json_type(TRY_CAST(new_row AS JSON)) = 'OBJECT')
)
SELECT source_table, row_id, lsn, commit_ts, new_row
FROM changes
QUALIFY lsn = max(lsn) OVER (PARTITION BY source_table, row_id) AND op <> 'D'
