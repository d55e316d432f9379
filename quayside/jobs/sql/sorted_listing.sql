SELECT id,
       row_number() OVER (ORDER BY status NULLS LAST, amount DESC NULLS LAST, ts NULLS LAST, id)
           AS row_no,
       status, amount, ts
FROM src_visits
