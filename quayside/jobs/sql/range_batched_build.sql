SELECT *,
       CAST((visit_date - DATE '2023-09-01') // 30 + 1 AS INTEGER) AS batch_no,
       DATE '2023-09-01' + (batch_no - 1) * 30 AS batch_start,
       least(batch_start + 30, DATE '2024-02-20') AS batch_end
FROM (
    SELECT CAST(ts AS DATE) AS visit_date, status, count(*) AS visits,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(22, 2)) AS amount
    FROM src_visits
    WHERE ts >= TIMESTAMP '2023-09-01' AND ts < TIMESTAMP '2024-02-20'
    GROUP BY 1, 2
)
