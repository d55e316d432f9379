WITH updates AS (
    SELECT DISTINCT lsn, row_id, old_id,
           TRY_CAST(old_row AS JSON) AS earlier, TRY_CAST(new_row AS JSON) AS later
    FROM change_feed
    WHERE source_table = 'public.places' AND op = 'U'
),
compared AS (
    SELECT lsn, row_id, [
               if(old_id <> row_id, 'id', NULL),
               if(CAST(earlier ->> 'account_id' AS BIGINT)
                  IS DISTINCT FROM CAST(later ->> 'account_id' AS BIGINT), 'account_id', NULL),
               if(CAST(earlier ->> 'zone_code' AS VARCHAR)
                  IS DISTINCT FROM CAST(later ->> 'zone_code' AS VARCHAR), 'zone_code', NULL),
               if(CAST(earlier ->> 'longitude' AS DOUBLE)
                  IS DISTINCT FROM CAST(later ->> 'longitude' AS DOUBLE), 'longitude', NULL),
               if(CAST(earlier ->> 'latitude' AS DOUBLE)
                  IS DISTINCT FROM CAST(later ->> 'latitude' AS DOUBLE), 'latitude', NULL),
               if(CAST(earlier ->> 'is_secret' AS BOOLEAN)
                  IS DISTINCT FROM CAST(later ->> 'is_secret' AS BOOLEAN), 'is_secret', NULL)
           ] AS differences
    FROM updates
    WHERE json_type(earlier) = 'OBJECT' AND json_type(later) = 'OBJECT'
)
SELECT lsn, row_id,
       [it FOR it IN differences IF it IS NOT NULL] AS changed_columns,
       list_has_any(differences, ['id', 'longitude', 'latitude']) AS affects_replica
FROM compared
