WITH changes AS (
    SELECT DISTINCT *, TRY_CAST(new_row AS JSON) AS payload
    FROM change_feed
    WHERE source_table = 'public.places'
      AND (op = 'D' OR json_type(TRY_CAST(new_row AS JSON)) = 'OBJECT')
)
SELECT lsn AS _version, row_id AS id,
       CAST(image ->> 'longitude' AS DOUBLE) AS longitude,
       CAST(image ->> 'latitude' AS DOUBLE) AS latitude,
       CAST(op = 'D' AS TINYINT) AS _is_deleted, received_at AS _synced_at
FROM (SELECT *, TRY_CAST(if(op = 'D', old_row, new_row) AS JSON) AS image FROM changes)
