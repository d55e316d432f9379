WITH numbers AS (
    SELECT record_id,
           CASE WHEN regexp_full_match(COLUMNS('^[ui][0-9]+$'), ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(COLUMNS('^[ui][0-9]+$') AS HUGEINT) END
    FROM landing_rows
),
typed AS (
    SELECT record_id,
           CAST(TRY_CAST(u8 AS UTINYINT) AS SMALLINT) AS u8,
           CAST(TRY_CAST(u16 AS USMALLINT) AS INTEGER) AS u16,
           CAST(TRY_CAST(u32 AS UINTEGER) AS BIGINT) AS u32,
           CAST(TRY_CAST(u64 AS UBIGINT) AS DECIMAL(20, 0)) AS u64,
           TRY_CAST(i8 AS TINYINT) AS i8,
           TRY_CAST(i16 AS SMALLINT) AS i16,
           TRY_CAST(i32 AS INTEGER) AS i32,
           TRY_CAST(i64 AS BIGINT) AS i64
    FROM numbers
)
SELECT typed.*, [it FOR it IN [
           if(raw.u8 IS NOT NULL AND typed.u8 IS NULL, 'u8', NULL),
           if(raw.u16 IS NOT NULL AND typed.u16 IS NULL, 'u16', NULL),
           if(raw.u32 IS NOT NULL AND typed.u32 IS NULL, 'u32', NULL),
           if(raw.u64 IS NOT NULL AND typed.u64 IS NULL, 'u64', NULL),
           if(raw.i8 IS NOT NULL AND typed.i8 IS NULL, 'i8', NULL),
           if(raw.i16 IS NOT NULL AND typed.i16 IS NULL, 'i16', NULL),
           if(raw.i32 IS NOT NULL AND typed.i32 IS NULL, 'i32', NULL),
           if(raw.i64 IS NOT NULL AND typed.i64 IS NULL, 'i64', NULL)
       ] IF it IS NOT NULL] AS refused
FROM typed JOIN landing_rows AS raw USING (record_id)
