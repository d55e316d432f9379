WITH log AS (
    SELECT 'accounts' AS destination, id, 0 AS lsn, 'I' AS op, true AS early, country
    FROM src_accounts
    UNION ALL BY NAME
    SELECT 'visits' AS destination, id, 0 AS lsn, 'I' AS op, true AS early, account_id, amount
    FROM src_visits
    UNION ALL BY NAME
    SELECT DISTINCT source_table[8:] AS destination, row_id AS id, lsn, op,
           received_at < TIMESTAMP '2024-03-15' AS early,
           TRY_CAST(new_row AS JSON) ->> 'country' AS country,
           CAST(TRY_CAST(new_row AS JSON) ->> 'account_id' AS BIGINT) AS account_id,
           CAST(TRY_CAST(new_row AS JSON) ->> 'amount' AS DECIMAL(12, 2)) AS amount
    FROM change_feed
    WHERE source_table IN ('public.accounts', 'public.visits')
      AND (op = 'D' OR json_type(TRY_CAST(new_row AS JSON)) = 'OBJECT')
)
SELECT stage, destination, id, country, account_id, amount, lsn AS _version
FROM (SELECT 'added' AS stage, * FROM log WHERE early UNION ALL SELECT 'final', * FROM log)
QUALIFY lsn = max(lsn) OVER (PARTITION BY stage, destination, id) AND op <> 'D'
