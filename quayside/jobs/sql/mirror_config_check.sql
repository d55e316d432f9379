WITH pieces AS (
    SELECT *,
           [trim(piece, '"') FOR piece IN string_split(source_identifier, '.')] AS source,
           [trim(piece, '`') FOR piece IN string_split(destination_identifier, '.')] AS target
    FROM mirror_mappings
),
named AS (
    SELECT *,
           if(len(source) IN (2, 3), source[-2], NULL) AS source_schema,
           if(len(source) <= 3, source[-1], NULL) AS source_name,
           if(len(target) <= 2, target[-1], NULL) AS destination
    FROM pieces
),
compared AS (
    SELECT *,
           (SELECT list(column_name ORDER BY column_name) FROM source_columns
            WHERE schema_name = source_schema AND table_name = source_name) AS available,
           (SELECT list(column_name) FROM declared_columns
            WHERE table_name = destination) AS declared
    FROM named
)
SELECT mapping_id, source_schema, source_name, destination,
       CASE WHEN len(source) > 3 OR len(target) > 2 THEN 'bad_identifier'
            WHEN available IS NULL THEN 'source_not_found'
            WHEN declared IS NULL THEN 'destination_not_declared'
            ELSE 'ok' END AS status,
       if(status = 'ok', [it FOR it IN available IF NOT list_contains(declared, it)], NULL)
           AS excluded,
       coalesce(do_initial_snapshot, true) AS do_initial_snapshot,
       coalesce(initial_snapshot_only, false) AS initial_snapshot_only,
       coalesce(resync, false) AS resync
FROM compared
