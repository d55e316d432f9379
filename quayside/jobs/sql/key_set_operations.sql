WITH visitors AS (SELECT account_id AS id FROM src_visits),
profiles AS (SELECT id FROM replica_profiles)
SELECT 'either' AS set_name, id FROM (FROM visitors UNION FROM profiles)
UNION ALL
SELECT 'both', id FROM (FROM visitors INTERSECT FROM profiles)
UNION ALL
SELECT 'only_visitors', id FROM (FROM visitors EXCEPT FROM profiles)
UNION ALL
SELECT 'only_profiles', id FROM (FROM profiles EXCEPT FROM visitors)
