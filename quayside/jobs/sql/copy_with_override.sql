SELECT id, country AS country_code, 'sandbox' AS tier, _synced_at AS synced_at,
       _is_deleted AS is_deleted, _version AS version, 'replica_profiles' AS copied_from
FROM replica_profiles
