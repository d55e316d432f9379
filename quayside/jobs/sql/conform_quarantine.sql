WITH checked AS (
    SELECT record_id, [it FOR it IN [
               CASE WHEN u8 IS NULL THEN 'u8:null'
                    WHEN NOT regexp_full_match(u8, ' *[+-]?[0-9]+ *') THEN 'u8:type'
                    WHEN TRY_CAST(u8 AS HUGEINT) BETWEEN 0 AND 255 THEN NULL
                    ELSE 'u8:range' END,
               CASE WHEN i32 IS NULL THEN 'i32:null'
                    WHEN NOT regexp_full_match(i32, ' *[+-]?[0-9]+ *') THEN 'i32:type'
                    WHEN TRY_CAST(i32 AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN NULL
                    ELSE 'i32:range' END,
               CASE WHEN grade IS NULL THEN 'grade:null'
                    WHEN trim(grade, ' ') NOT IN ('low', 'mid', 'high') THEN 'grade:type' END,
               CASE WHEN label IS NULL THEN 'label:null' END,
               CASE WHEN NOT regexp_full_match(
                        uuid, ' *[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12} *')
                    THEN 'uuid:type' END
           ] IF it IS NOT NULL] AS reasons
    FROM landing_rows
)
SELECT record_id, if(len(reasons) = 0, 'target', 'quarantine') AS stored_in, reasons FROM checked
