SELECT id, if(modified_at < TIMESTAMP '2024-02-01', 1, 2) AS load_no,
       row_number() OVER (ORDER BY load_no, ts NULLS LAST, id) AS unique_id
FROM src_visits
