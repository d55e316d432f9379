SELECT id, country, tier, seats, credit, tags, settings, updated_at, _synced_at, _version
FROM replica_profiles
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _version DESC, _synced_at DESC) = 1
    AND _is_deleted = 0
