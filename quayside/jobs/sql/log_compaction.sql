SELECT id, country, tier, seats, credit, updated_at, _synced_at, _is_deleted, _version
FROM replica_profiles
WHERE _synced_at < TIMESTAMP '2024-03-01'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _version DESC, _synced_at DESC) = 1
UNION ALL
SELECT id, country, tier, seats, credit, updated_at, _synced_at, _is_deleted, _version
FROM replica_profiles
WHERE _synced_at >= TIMESTAMP '2024-03-01'
