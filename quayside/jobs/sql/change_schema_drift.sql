WITH changes AS (
    SELECT DISTINCT *, TRY_CAST(new_row AS JSON) AS payload
    FROM change_feed
    WHERE json_type(TRY_CAST(new_row AS JSON)) = 'OBJECT'
),
fields AS (
    SELECT source_table, commit_ts,
           unnest(json_keys(payload)) AS field_name, unnest(json_type(payload, '$.*')) AS value_type
    FROM changes
)
SELECT source_table, field_name,
       count(*) AS changes,
       count(*) FILTER (value_type = 'NULL') AS null_values,
       (SELECT count(*) FROM changes WHERE source_table = fields.source_table) - count(*) AS absent,
       min(commit_ts) AS first_seen,
       max(commit_ts) AS last_seen,
       EXISTS (FROM source_columns
               WHERE schema_name || '.' || table_name = source_table AND column_name = field_name)
           AS in_catalog
FROM fields
GROUP BY source_table, field_name
