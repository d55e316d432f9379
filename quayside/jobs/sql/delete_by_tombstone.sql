WITH winners AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS log_rows,
           coalesce(_is_deleted = 0 AND tier = 'trial', false) AS doomed
    FROM replica_profiles
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _version DESC, _synced_at DESC) = 1
)
SELECT id, tier, _version, _is_deleted, _synced_at, log_rows FROM winners WHERE NOT doomed
UNION ALL
SELECT id, NULL, _version + 1, CAST(1 AS TINYINT), TIMESTAMP '2024-03-29', log_rows + 1
FROM winners WHERE doomed
