WITH existing AS (
    SELECT id, country FROM replica_profiles
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _version DESC, _synced_at DESC) = 1
        AND _is_deleted = 0
)
SELECT coalesce(desired.id, existing.id) AS id,
       CASE WHEN existing.id IS NULL THEN 'create'
            WHEN desired.id IS NULL THEN 'delete'
            WHEN desired.country IS DISTINCT FROM existing.country THEN 'update'
            ELSE 'unchanged' END AS sync_action,
       if(desired.id IS NULL, 'keep', sync_action) AS action_without_prune,
       desired.country AS desired_country,
       existing.country AS existing_country
FROM src_accounts AS desired FULL JOIN existing ON desired.id = existing.id
