SELECT id, country, tier, seats, credit, updated_at, _synced_at, _is_deleted, _version,
       _version < max(_version) OVER (PARTITION BY id) AS is_stale
FROM replica_profiles
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _synced_at DESC, _version DESC) = 1
