SELECT id, zone_code, longitude, latitude,
       CAST(strftime(modified_at, '%Y%m%d') AS INTEGER) AS date_id
FROM src_places
WHERE is_secret = false
