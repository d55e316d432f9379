WITH changes AS (
    SELECT DISTINCT *, TRY_CAST(new_row AS JSON) AS payload
    FROM change_feed
    WHERE source_table = 'public.places'
      AND (op = 'D' OR json_type(TRY_CAST(new_row AS JSON)) = 'OBJECT')
),
log AS (
    SELECT id, 0 AS lsn, 'I' AS op, zone_code FROM src_places
    UNION ALL
    SELECT row_id, lsn, op, payload ->> 'zone_code' FROM changes
),
both_settings AS (
    SELECT unnest([true, false]) AS honour_key_updates, * FROM log
    UNION ALL
    SELECT true, old_id, lsn, 'D', NULL FROM changes WHERE op = 'U' AND old_id <> row_id
)
SELECT honour_key_updates, id, zone_code, lsn AS _version
FROM both_settings
QUALIFY lsn = max(lsn) OVER (PARTITION BY honour_key_updates, id) AND op <> 'D'
