SELECT allow_nullable_key, id, country, tier, credit, _version
FROM (SELECT unnest([true, false]) AS allow_nullable_key, * FROM replica_profiles)
WHERE allow_nullable_key OR country IS NOT NULL
QUALIFY _is_deleted = 0 AND 1 = row_number() OVER (
    PARTITION BY allow_nullable_key, id, country ORDER BY _version DESC, _synced_at DESC)
