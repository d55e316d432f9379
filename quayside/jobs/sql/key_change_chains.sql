WITH RECURSIVE moves AS (
    SELECT DISTINCT lsn, source_table, old_id, row_id
    FROM change_feed
    WHERE op = 'U' AND old_id <> row_id
),
linked AS (
    SELECT *,
           (SELECT min(lsn) FROM moves
            WHERE source_table = this.source_table AND old_id = this.row_id AND lsn > this.lsn)
               AS successor
    FROM moves AS this
),
chains AS (
    SELECT lsn, source_table, old_id, row_id AS final_id, lsn AS final_lsn,
           CAST(1 AS BIGINT) AS hops
    FROM linked
    WHERE successor IS NULL
    UNION ALL
    SELECT linked.lsn, linked.source_table, linked.old_id, final_id, final_lsn, hops + 1
    FROM linked JOIN chains ON chains.lsn = linked.successor
)
SELECT * FROM chains
