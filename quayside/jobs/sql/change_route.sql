WITH pieces AS (
    SELECT *,
           [trim(piece, '"') FOR piece IN string_split(source_identifier, '.')] AS source,
           [trim(piece, '`') FOR piece IN string_split(destination_identifier, '.')] AS target
    FROM mirror_mappings
),
routes AS (
    SELECT mapping_id, source[-2] || '.' || source[-1] AS source_table, table_name AS destination,
           list(column_name) AS declared
    FROM pieces JOIN declared_columns ON table_name = target[-1]
    WHERE len(source) IN (2, 3) AND len(target) <= 2
    GROUP BY 1, 2, 3
),
changes AS (
    SELECT DISTINCT lsn, source_table, op, row_id,
           list_sort(coalesce(json_keys(TRY_CAST(new_row AS JSON)), [])) AS fields
    FROM change_feed
)
SELECT mapping_id, lsn, destination, op, row_id,
       [it FOR it IN fields IF list_contains(declared, it)] AS kept_fields,
       [it FOR it IN fields IF NOT list_contains(declared, it)] AS dropped_fields
FROM changes JOIN routes USING (source_table)
