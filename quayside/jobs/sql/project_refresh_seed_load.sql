WITH split AS (
    SELECT line_id,
           [nullif(if(starts_with(it, '"'), replace(it[2:-2], '""', '"'), it), '')
            FOR it IN regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^";]*);', 1)] AS fields
    FROM lookup_lines
    WHERE line_no <> 1 AND regexp_full_match(line_text || ';', '(("([^"]|"")*"|[^";]*);){5}')
)
SELECT fields[1] AS zone_code, fields[2] AS zone_name, fields[3] AS country,
       TRY_CAST(fields[4] AS DECIMAL(5, 2)) AS tax_rate, TRY_CAST(fields[5] AS DATE) AS valid_from
FROM split
WHERE zone_code IS NOT NULL
  AND (fields[4] IS NULL OR regexp_full_match(fields[4], '[0-9]{1,3}(\.[0-9]{1,2})?'))
  AND (fields[5] IS NULL OR strftime(valid_from, '%Y-%m-%d') = fields[5]
                            AND year(valid_from) BETWEEN 1 AND 9999)
QUALIFY line_id = max(line_id) OVER (PARTITION BY zone_code)
