WITH changes AS (
    SELECT DISTINCT *, TRY_CAST(new_row AS JSON) AS payload
    FROM change_feed
    WHERE source_table = 'public.visits' AND op = 'I'
      AND json_type(TRY_CAST(new_row AS JSON)) = 'OBJECT'
)
SELECT lsn, row_id AS visit_id, CAST(payload ->> 'account_id' AS BIGINT) AS account_id,
       CAST(strftime(CAST(payload ->> 'ts' AS TIMESTAMP), '%Y%m%d') AS INTEGER) AS date_id,
       CAST(payload ->> 'amount' AS DECIMAL(12, 2)) AS amount,
       country, if(username IS NULL, NULL, '********') AS username
FROM changes LEFT JOIN src_accounts ON id = CAST(payload ->> 'account_id' AS BIGINT)
