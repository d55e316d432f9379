WITH checked AS (
    SELECT batch_id, record_id,
           CASE WHEN regexp_full_match(u8, ' *[+-]?[0-9]+ *') THEN TRY_CAST(u8 AS HUGEINT) END
               AS amount,
           coalesce(label IS NULL OR amount NOT BETWEEN 0 AND 255, true) AS is_bad
    FROM landing_rows
)
SELECT batch_id,
       if(bool_or(is_bad), 'rolled_back', 'committed') AS outcome,
       count(*) AS rows_offered,
       count(*) FILTER (is_bad) AS bad_rows,
       min(record_id) FILTER (is_bad) AS first_bad_record,
       if(bool_or(is_bad), 0, count(*)) AS rows_stored,
       CAST(if(bool_or(is_bad), 0, sum(amount) FILTER (NOT is_bad)) AS BIGINT) AS u8_sum
FROM checked
GROUP BY batch_id
