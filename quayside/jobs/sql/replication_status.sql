SELECT source_table,
       count(*) AS deliveries,
       count(DISTINCT lsn) AS changes,
       count(DISTINCT row_id) AS key_count,
       count(DISTINCT row_id) FILTER (is_newest AND op = 'D') AS deleted_keys,
       deleted_keys / key_count AS deleted_share,
       max(lsn) AS max_version,
       max(received_at) AS last_synced_at,
       (epoch_us(TIMESTAMP '2024-03-30') - epoch_us(last_synced_at)) / 1e6 AS lag_seconds,
       CASE WHEN lag_seconds <= 12 * 3600 THEN 'pass'
            WHEN lag_seconds <= 48 * 3600 THEN 'warn' ELSE 'error' END AS status
FROM (
    SELECT *, lsn = max(lsn) OVER (PARTITION BY source_table, row_id) AS is_newest FROM change_feed
)
GROUP BY source_table
