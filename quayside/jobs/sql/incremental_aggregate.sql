WITH changes AS (
    SELECT DISTINCT *, TRY_CAST(new_row AS JSON) AS payload
    FROM change_feed
    WHERE source_table = 'public.visits'
      AND (op = 'D' OR json_type(TRY_CAST(new_row AS JSON)) = 'OBJECT')
),
log AS (
    SELECT unnest([0, 1, 2]) AS run_no, id, 0 AS lsn, 'I' AS op, place_id, amount FROM src_visits
    UNION ALL
    SELECT unnest(if(received_at < TIMESTAMP '2024-03-15', [1, 2], [2])), row_id, lsn, op,
           CAST(payload ->> 'place_id' AS BIGINT), CAST(payload ->> 'amount' AS DECIMAL(12, 2))
    FROM changes
)
SELECT run_no, place_id, count(*) AS visits,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22, 2)) AS amount
FROM (FROM log QUALIFY lsn = max(lsn) OVER (PARTITION BY run_no, id) AND op <> 'D')
GROUP BY 1, 2
