WITH pieces AS (
    SELECT *,
           [trim(piece, '"') FOR piece IN string_split(source_identifier, '.')] AS source,
           [trim(piece, '`') FOR piece IN string_split(destination_identifier, '.')] AS target
    FROM mirror_mappings
),
mapped AS (
    SELECT source[-2] || '.' || source[-1] AS mapped_table,
           len(target) <= 2 AND target[-1] IN (SELECT table_name FROM declared_columns) AS declared
    FROM pieces
    WHERE len(source) IN (2, 3)
),
judged AS (
    SELECT source_table, lsn,
           CASE WHEN source_table NOT IN (SELECT schema_name || '.' || table_name
                                          FROM source_columns) THEN 'source_unknown'
                WHEN source_table NOT IN (SELECT mapped_table FROM mapped) THEN 'not_mapped'
                WHEN source_table NOT IN (SELECT mapped_table FROM mapped WHERE declared)
                    THEN 'destination_not_declared'
                WHEN op = 'D' OR json_type(TRY_CAST(new_row AS JSON)) = 'OBJECT' THEN 'routed'
                ELSE 'unreadable' END AS outcome
    FROM change_feed
)
SELECT source_table, outcome,
       count(DISTINCT lsn) AS changes, min(lsn) AS first_lsn, max(lsn) AS last_lsn
FROM judged
GROUP BY 1, 2
