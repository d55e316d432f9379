WITH places AS (
    SELECT *, coalesce(modified_at < TIMESTAMP '2023-07-01', false) AS is_old FROM src_places
)
SELECT 'replace' AS write_mode, id, zone_code, is_secret FROM places WHERE NOT is_old
UNION ALL
SELECT 'keep', id, zone_code, NULL FROM places WHERE is_old
UNION ALL
SELECT 'truncate', id, zone_code, NULL FROM places WHERE NOT is_old
UNION ALL
SELECT 'keep_absent', id, zone_code, is_secret FROM places WHERE NOT is_old
