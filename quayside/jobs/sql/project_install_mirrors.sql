WITH changes AS (
    SELECT DISTINCT source_table, row_id AS id, lsn, op, TRY_CAST(new_row AS JSON) AS payload
    FROM change_feed
    WHERE op = 'D' OR json_type(TRY_CAST(new_row AS JSON)) = 'OBJECT'
),
log AS (
    SELECT 'accounts' AS destination, id, 0 AS lsn, 'I' AS op, country FROM src_accounts
    UNION ALL BY NAME
    SELECT 'places' AS destination, id, 0 AS lsn, 'I' AS op, longitude AS degrees FROM src_places
    UNION ALL BY NAME
    SELECT unnest(['places', 'moves']) AS destination, id, lsn, op,
           CAST(payload ->> 'longitude' AS DOUBLE) AS degrees
    FROM changes WHERE source_table = 'public.places'
    UNION ALL BY NAME
    SELECT 'sessions' AS destination, id, lsn, op, payload ->> 'hits' AS counted
    FROM changes WHERE source_table = 'public.sessions'
)
SELECT destination, id, TRY_CAST(degrees AS FLOAT) AS longitude, country,
       TRY_CAST(counted AS INTEGER) AS hits, lsn AS _version
FROM log
WHERE op = 'D'
   OR (degrees IS NULL OR isfinite(longitude)) AND (counted IS NULL OR hits IS NOT NULL)
QUALIFY lsn = max(lsn) OVER (PARTITION BY destination, id) AND op <> 'D'
