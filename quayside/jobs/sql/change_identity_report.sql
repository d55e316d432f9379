SELECT schema_name, table_name, identity_code,
       CASE identity_code WHEN 'd' THEN 'default' WHEN 'n' THEN 'nothing'
                          WHEN 'f' THEN 'full' WHEN 'i' THEN 'index' END AS replica_identity,
       count(DISTINCT lsn) AS changes,
       count(DISTINCT lsn) FILTER (old_id IS NOT NULL) AS with_old_id,
       count(DISTINCT lsn) FILTER (old_row IS NOT NULL) AS with_old_row
FROM (SELECT DISTINCT schema_name, table_name, identity_code FROM source_columns)
LEFT JOIN change_feed ON source_table = schema_name || '.' || table_name AND op IN ('U', 'D')
GROUP BY 1, 2, 3
