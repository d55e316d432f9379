WITH changes AS (SELECT DISTINCT lsn, source_table, row_id, received_at FROM change_feed)
SELECT late.lsn, source_table, row_id,
       max(newer.lsn) AS overtaken_by,
       max(epoch_us(late.received_at) - epoch_us(newer.received_at)) AS late_micros
FROM changes AS late JOIN changes AS newer USING (source_table, row_id)
WHERE newer.lsn > late.lsn AND newer.received_at < late.received_at
GROUP BY 1, 2, 3
