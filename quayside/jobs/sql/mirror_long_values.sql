WITH log AS (
    SELECT id, 0 AS lsn, 'I' AS op, balance, bio, true AS states_bio FROM src_accounts
    UNION ALL
    SELECT DISTINCT row_id, lsn, op, payload ->> 'balance', payload ->> 'bio',
           op <> 'D' AND json_exists(payload, '$.bio')
    FROM (SELECT *, TRY_CAST(new_row AS JSON) AS payload FROM change_feed)
    WHERE source_table = 'public.accounts' AND (op = 'D' OR json_type(payload) = 'OBJECT')
),
bios AS (
    SELECT id, bio FROM log WHERE states_bio QUALIFY lsn = max(lsn) OVER (PARTITION BY id)
),
live AS (
    SELECT id, lsn, balance,
           split_part(balance, '.', 1) AS whole, split_part(balance, '.', 2) AS fraction
    FROM log
    QUALIFY lsn = max(lsn) OVER (PARTITION BY id) AND op <> 'D'
),
rounded AS (
    SELECT *,
           CASE WHEN regexp_full_match(balance, '[+-]?[0-9]+(\.[0-9]+)?')
                     AND length(ltrim(whole, '+-0')) <= 20
                THEN CAST(ltrim(whole, '+-') || rpad(fraction, 18, '0') AS HUGEINT)
                     + CAST(fraction[19] >= '5' AS INTEGER) END AS units,
           lpad(CAST(units AS VARCHAR), 39, '0') AS digits
    FROM live
)
SELECT id,
       TRY_CAST(if(balance[1] = '-', '-', '') || digits[:21] || '.' || digits[22:]
                AS DECIMAL(38, 18)) AS balance,
       bio, lsn AS _version
FROM rounded LEFT JOIN bios USING (id)
