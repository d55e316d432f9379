WITH changes AS (
    SELECT DISTINCT *, TRY_CAST(new_row AS JSON) AS payload, source_table[8:] AS destination
    FROM change_feed
    WHERE source_table IN ('public.accounts', 'public.visits')
      AND (op = 'D' OR json_type(TRY_CAST(new_row AS JSON)) = 'OBJECT')
),
log AS (
    SELECT destination, row_id AS id, lsn, op, received_at FROM changes
    UNION ALL
    SELECT destination, old_id, lsn, 'D', received_at FROM changes
    WHERE op = 'U' AND old_id <> row_id
    UNION ALL
    SELECT 'accounts', id, 0, 'I', TIMESTAMP '2024-03-01' FROM src_accounts
    UNION ALL
    SELECT 'visits', id, 0, 'I', TIMESTAMP '2024-03-01' FROM src_visits
),
newest AS (
    SELECT * FROM log QUALIFY lsn = max(lsn) OVER (PARTITION BY destination, id)
)
SELECT destination, count(id) AS key_count, count(id) FILTER (op = 'D') AS deleted_keys,
       max(lsn) AS max_version, max(received_at) AS last_synced_at
FROM (VALUES ('accounts'), ('visits')) AS destinations (destination)
LEFT JOIN newest USING (destination)
GROUP BY destination
