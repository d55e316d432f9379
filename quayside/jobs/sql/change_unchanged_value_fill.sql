WITH changes AS (
    SELECT DISTINCT *, TRY_CAST(new_row AS JSON) AS payload
    FROM change_feed
    WHERE source_table = 'public.accounts' AND op <> 'D'
      AND json_type(TRY_CAST(new_row AS JSON)) = 'OBJECT'
),
traced AS (
    SELECT lsn, row_id,
           max(lsn) FILTER (json_exists(payload, '$.bio'))
               OVER (PARTITION BY row_id ORDER BY lsn) AS stated_at
    FROM changes
)
SELECT traced.lsn, traced.row_id,
       if(stated_at IS NULL, src_accounts.bio, payload ->> 'bio') AS bio,
       CASE WHEN stated_at = traced.lsn THEN 'change'
            WHEN stated_at IS NOT NULL THEN 'earlier'
            WHEN src_accounts.id IS NOT NULL THEN 'snapshot'
            ELSE 'unknown' END AS origin
FROM traced
LEFT JOIN changes ON changes.lsn = stated_at
LEFT JOIN src_accounts ON src_accounts.id = traced.row_id
