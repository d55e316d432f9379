-- The tier of each live profile.
SELECT id AS account_id, newest.tier
FROM (
    SELECT id, max(struct(_version, _synced_at, _is_deleted, tier)) AS newest
    FROM replica_profiles
    GROUP BY id
)
WHERE newest._is_deleted = 0
