WITH changes AS (
    SELECT DISTINCT *, TRY_CAST(new_row AS JSON) AS payload
    FROM change_feed
    WHERE source_table IN ('public.accounts', 'public.places', 'public.visits')
      AND (op = 'D' OR json_type(TRY_CAST(new_row AS JSON)) = 'OBJECT')
),
log AS (
    SELECT 'accounts' AS destination, id, 0 AS lsn, 'I' AS op, username, country FROM src_accounts
    UNION ALL BY NAME
    SELECT 'places' AS destination, id, 0 AS lsn, 'I' AS op, longitude, latitude FROM src_places
    UNION ALL BY NAME
    SELECT 'visits' AS destination, id, 0 AS lsn, 'I' AS op, account_id, ts, amount FROM src_visits
    UNION ALL BY NAME
    SELECT 'accounts' AS destination, row_id AS id, lsn, op,
           payload ->> 'username' AS username, payload ->> 'country' AS country
    FROM changes WHERE source_table = 'public.accounts'
    UNION ALL BY NAME
    SELECT 'places' AS destination, row_id AS id, lsn, op,
           CAST(payload ->> 'longitude' AS DOUBLE) AS longitude,
           CAST(payload ->> 'latitude' AS DOUBLE) AS latitude
    FROM changes WHERE source_table = 'public.places'
    UNION ALL BY NAME
    SELECT 'visits' AS destination, row_id AS id, lsn, op,
           CAST(payload ->> 'account_id' AS BIGINT) AS account_id,
           CAST(payload ->> 'ts' AS TIMESTAMP) AS ts,
           CAST(payload ->> 'amount' AS DECIMAL(12, 2)) AS amount
    FROM changes WHERE source_table = 'public.visits'
)
SELECT destination, id, username, country, longitude, latitude, account_id, ts, amount,
       lsn AS _version
FROM log
QUALIFY lsn = max(lsn) OVER (PARTITION BY destination, id) AND op <> 'D'
