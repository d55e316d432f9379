SELECT as_of, id, country, tier, seats, credit, updated_at, _synced_at, _is_deleted, _version
FROM (
    SELECT 'january' AS as_of, * FROM replica_profiles WHERE _synced_at < TIMESTAMP '2024-02-01'
    UNION ALL
    SELECT 'latest', * FROM replica_profiles
)
QUALIFY row_number() OVER (PARTITION BY as_of, id ORDER BY _version DESC, _synced_at DESC) = 1
