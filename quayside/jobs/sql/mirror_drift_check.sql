WITH changes AS (
    SELECT DISTINCT source_table[8:] AS destination, row_id AS id, lsn, op,
           TRY_CAST(new_row AS JSON) AS payload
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
    SELECT destination, id, lsn, op,
           payload ->> 'username' AS username, payload ->> 'country' AS country,
           CAST(payload ->> 'longitude' AS DOUBLE) AS longitude,
           CAST(payload ->> 'latitude' AS DOUBLE) AS latitude,
           CAST(if(destination = 'visits', payload ->> 'account_id', NULL) AS BIGINT) AS account_id,
           CAST(payload ->> 'ts' AS TIMESTAMP) AS ts,
           CAST(payload ->> 'amount' AS DECIMAL(12, 2)) AS amount
    FROM changes
),
replica AS (FROM log QUALIFY lsn = max(lsn) OVER (PARTITION BY destination, id)),
present AS (
    SELECT 'accounts' AS destination, id, username, country FROM end_accounts
    UNION ALL BY NAME
    SELECT 'places' AS destination, id, longitude, latitude FROM end_places
    UNION ALL BY NAME
    SELECT 'visits' AS destination, id, account_id, ts, amount FROM end_visits
),
pairs AS (
    SELECT destination, id, lsn, p.id IS NOT NULL AS in_source, coalesce(op <> 'D', false) AS live,
           [name FOR name IN [
               if(p.username IS DISTINCT FROM r.username, 'username', NULL),
               if(p.country IS DISTINCT FROM r.country, 'country', NULL),
               if(p.longitude IS DISTINCT FROM r.longitude, 'longitude', NULL),
               if(p.latitude IS DISTINCT FROM r.latitude, 'latitude', NULL),
               if(p.account_id IS DISTINCT FROM r.account_id, 'account_id', NULL),
               if(p.ts IS DISTINCT FROM r.ts, 'ts', NULL),
               if(p.amount IS DISTINCT FROM r.amount, 'amount', NULL)
           ] IF name IS NOT NULL] AS differing
    FROM present p FULL JOIN replica r USING (destination, id)
)
SELECT destination, id,
       CASE WHEN NOT live THEN 'missing' WHEN NOT in_source THEN 'surplus' ELSE 'stale' END AS drift,
       if(live AND in_source, differing, []) AS differing_columns, lsn AS _version
FROM pairs
WHERE live <> in_source OR live AND len(differing) > 0
