WITH trimmed AS (
    SELECT record_id, trim(COLUMNS(* EXCLUDE (record_id, batch_id)), ' ') FROM landing_rows
)
SELECT record_id,
       CASE WHEN regexp_full_match(f32, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(f32 AS FLOAT)) THEN TRY_CAST(f32 AS FLOAT) END AS f32,
       CASE WHEN regexp_full_match(f64, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(f64 AS DOUBLE)) THEN TRY_CAST(f64 AS DOUBLE) END AS f64,
       CASE WHEN regexp_full_match(price, '[+-]?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(TRY_CAST(price AS DECIMAL(38, 2)) AS DECIMAL(10, 2)) END AS price,
       CASE WHEN lower(flag) IN ('true', '1') THEN true
            WHEN lower(flag) IN ('false', '0') THEN false END AS flag,
       CASE WHEN regexp_full_match(born_on, '(19|2[0-2])\d\d-\d\d-\d\d')
            THEN TRY_CAST(born_on AS DATE) END AS born_on,
       CASE WHEN regexp_full_match(
                seen_at, '(19|2[0-2])\d\d-\d\d-\d\d[ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,9})?')
            THEN TRY_CAST(seen_at[:26] AS TIMESTAMP) END AS seen_at,
       CASE WHEN regexp_full_match(uuid, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
            THEN lower(uuid) END AS uuid,
       CASE WHEN grade IN ('low', 'mid', 'high') THEN grade END AS grade
FROM trimmed
