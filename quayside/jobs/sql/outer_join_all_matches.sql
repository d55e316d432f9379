SELECT CASE WHEN place.account_id = profile.id THEN 'both'
            WHEN place.id IS NOT NULL THEN 'left'
            ELSE 'right' END AS side,
       place.id AS place_id, account_id, zone_code, profile.id AS profile_id, _version, seats
FROM src_places AS place
FULL JOIN (FROM replica_profiles WHERE _is_deleted = 1) AS profile ON place.account_id = profile.id
