SELECT *, CAST(0 AS BIGINT) AS _version, CAST(0 AS TINYINT) AS _is_deleted,
       TIMESTAMP '2024-03-01' AS _synced_at
FROM (
    SELECT 'accounts' AS destination, id, username FROM src_accounts
    UNION ALL BY NAME
    SELECT 'places' AS destination, id, longitude, latitude FROM src_places
    UNION ALL BY NAME
    SELECT 'visits' AS destination, id, ts FROM src_visits
)
