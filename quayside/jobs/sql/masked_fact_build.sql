SELECT visit.id, CAST(strftime(ts, '%Y%m%d') AS INTEGER) AS date_id, amount,
       account.id IS NOT NULL AS has_account, country,
       if(email IS NULL, NULL, '********') AS email,
       place.id IS NOT NULL AS has_place, zone_code,
       if(is_secret = false, longitude, NULL) AS longitude,
       if(is_secret = false, latitude, NULL) AS latitude
FROM src_visits AS visit
LEFT JOIN src_accounts AS account ON account.id = visit.account_id
LEFT JOIN src_places AS place ON place.id = visit.place_id
