SELECT id, CAST(strftime(ts, '%Y%m%d') AS INTEGER) AS date_id,
       CAST(strftime(ts, '%y%m%d') AS INTEGER) AS short_date_id
FROM src_visits
