WITH lines AS (
    SELECT file_name, line_no, line_id,
           [if(starts_with(it, '"'), replace(it[2:-2], '""', '"'), it)
            FOR it IN regexp_extract_all(line, '("(?:[^"]|"")*"|[^";]*);', 1)] AS fields
    FROM (
        SELECT *, if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) || ';' AS line
        FROM lookup_lines
    )
    WHERE regexp_full_match(line, '(("([^"]|"")*"|[^";]*);)+')
),
headers AS (
    SELECT file_name, fields AS names
    FROM lines
    WHERE line_no = 1
      AND list_sort([it FOR it IN fields IF it IN ('zone_code', 'valid_from', 'tax_rate')])
          = ['tax_rate', 'valid_from', 'zone_code']
),
texts AS (
    SELECT line_id, fields[list_position(names, 'zone_code')] AS zone_code,
           fields[list_position(names, 'valid_from')] AS day,
           fields[list_position(names, 'tax_rate')] AS rate
    FROM lines JOIN headers USING (file_name)
    WHERE line_no <> 1 AND len(fields) = len(names)
),
rates AS (
    SELECT line_id, zone_code, TRY_CAST(day AS DATE) AS valid_from,
           TRY_CAST(rate AS DECIMAL(5, 2)) AS tax_rate
    FROM texts
    WHERE zone_code <> '' AND regexp_full_match(rate, '[0-9]{1,3}(\.[0-9]{1,2})?')
      AND strftime(valid_from, '%Y-%m-%d') = day AND year(valid_from) BETWEEN 1 AND 9999
),
rated AS (
    SELECT p.zone_code, v.ts, CAST(v.amount AS DECIMAL(24, 2)) AS amount, r.tax_rate
    FROM src_visits v
    LEFT JOIN src_places p ON p.id = v.place_id
    LEFT JOIN rates r ON r.zone_code = p.zone_code AND r.valid_from <= v.ts
    QUALIFY row_number() OVER (PARTITION BY v.id ORDER BY r.valid_from DESC, r.line_id DESC) = 1
)
SELECT zone_code, CAST(100 * year(ts) + month(ts) AS INTEGER) AS month_id, count(*) AS visits,
       count(*) - count(tax_rate) AS unrated,
       CAST(coalesce(sum(amount * tax_rate * 0.01), 0) AS DECIMAL(30, 6)) AS tax
FROM rated
GROUP BY ALL
