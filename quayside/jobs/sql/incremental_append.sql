SELECT lsn, source_table, op, row_id, received_at,
       CASE WHEN received_at < TIMESTAMP '2024-03-10' THEN 1
            WHEN received_at < TIMESTAMP '2024-03-20' THEN 2
            ELSE 3 END AS _run_id
FROM change_feed
