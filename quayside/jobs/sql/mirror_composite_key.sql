WITH changes AS (
    SELECT DISTINCT row_id, lsn, op, TRY_CAST(if(op = 'D', old_row, new_row) AS JSON) AS image
    FROM change_feed
    WHERE source_table = 'public.places'
),
log AS (
    SELECT zone_code, id, 0 AS lsn, 'I' AS op, longitude, CAST(latitude AS VARCHAR) AS sent
    FROM src_places
    UNION ALL
    SELECT image ->> 'zone_code', row_id, lsn, op,
           CAST(image ->> 'longitude' AS DOUBLE), image ->> 'latitude'
    FROM changes
)
SELECT zone_code, id, longitude, TRY_CAST(sent AS DECIMAL(7, 5)) AS latitude, lsn AS _version
FROM log
WHERE zone_code IS NOT NULL
  AND (op = 'D' OR sent IS NULL OR abs(TRY_CAST(sent AS DECIMAL(18, 5))) < 100)
QUALIFY lsn = max(lsn) OVER (PARTITION BY zone_code, id) AND op <> 'D'
