WITH changes AS (
    SELECT DISTINCT lsn, op, coalesce(old_id, row_id) AS old_key, TRY_CAST(old_row AS JSON) AS image
    FROM change_feed
    WHERE source_table = 'public.places' AND op IN ('U', 'D')
)
SELECT 'full' AS identity_policy, lsn, op, true AS accepted, old_key AS before_id,
       image ->> 'zone_code' AS before_zone_code,
       CAST(image ->> 'longitude' AS DOUBLE) AS before_longitude,
       CAST(image ->> 'latitude' AS DOUBLE) AS before_latitude
FROM changes
UNION ALL
SELECT 'index', lsn, op, true, old_key, image ->> 'zone_code', NULL, NULL FROM changes
UNION ALL
SELECT 'default', lsn, op, true, old_key, NULL, NULL, NULL FROM changes
UNION ALL
SELECT 'nothing', lsn, op, false, NULL, NULL, NULL, NULL FROM changes
