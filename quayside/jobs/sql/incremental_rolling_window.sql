WITH visits AS (
    SELECT place_id, CAST(ts AS DATE) AS day, account_id, amount,
           CASE WHEN modified_at >= TIMESTAMP '2024-02-29' THEN 3
                WHEN modified_at >= TIMESTAMP '2024-02-01' THEN 2
                ELSE 1 END AS first_run
    FROM src_visits
    WHERE place_id IS NOT NULL AND ts IS NOT NULL
)
SELECT place_id, visit_date, count(*) AS visits_7d, count(DISTINCT account_id) AS accounts_7d,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22, 2)) AS amount_7d, max(first_run) AS _run_id
FROM (SELECT DISTINCT place_id, day AS visit_date FROM visits) JOIN visits USING (place_id)
WHERE day BETWEEN visit_date - 6 AND visit_date
GROUP BY place_id, visit_date
