WITH parsed AS (
    SELECT id, balance, regexp_full_match(balance, '[+-]?[0-9]+(\.[0-9]+)?') AS is_numeric,
           split_part(balance, '.', 1) AS whole, split_part(balance, '.', 2) AS fraction
    FROM src_accounts
),
rounded AS (
    SELECT *,
           CASE WHEN is_numeric AND length(ltrim(whole, '+-0')) <= 20
                THEN CAST(ltrim(whole, '+-') || rpad(fraction, 18, '0') AS HUGEINT)
                     + CAST(fraction[19] >= '5' AS INTEGER) END AS units,
           lpad(CAST(units AS VARCHAR), 39, '0') AS digits
    FROM parsed
)
SELECT id, balance AS balance_text,
       TRY_CAST(if(balance[1] = '-', '-', '') || digits[:21] || '.' || digits[22:]
                AS DECIMAL(38, 18)) AS balance_decimal,
       CASE WHEN balance IS NULL THEN 'missing'
            WHEN NOT is_numeric THEN 'not_numeric'
            WHEN balance_decimal IS NULL THEN 'overflow'
            WHEN length(rtrim(fraction, '0')) > 18 THEN 'rounded'
            ELSE 'exact' END AS outcome
FROM rounded
