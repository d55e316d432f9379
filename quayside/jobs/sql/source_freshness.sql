SELECT source_name, last_loaded_at,
       (epoch_us(TIMESTAMP '2024-03-30') - epoch_us(last_loaded_at)) / 1e6 AS age_seconds,
       CASE WHEN age_seconds <= 12 * 3600 THEN 'pass'
            WHEN age_seconds <= 48 * 3600 THEN 'warn' ELSE 'error' END AS status
FROM (
    SELECT 'replica_profiles' AS source_name, max(_synced_at) AS last_loaded_at
    FROM replica_profiles
    UNION ALL
    SELECT 'src_visits', max(modified_at) FROM src_visits
    UNION ALL
    SELECT 'feed:' || source_table, max(received_at) FROM change_feed GROUP BY source_table
)
