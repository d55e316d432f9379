SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (VALUES
    ('visits_account_not_null', (SELECT count(*) FROM src_visits WHERE account_id IS NULL)),
    ('visits_ts_not_null', (SELECT count(*) FROM src_visits WHERE ts IS NULL)),
    ('accounts_id_unique',
     (SELECT count(*) FROM (SELECT id FROM src_accounts GROUP BY 1 HAVING count(id) > 1))),
    ('accounts_username_unique',
     (SELECT count(*) FROM (SELECT username FROM src_accounts GROUP BY 1 HAVING count(username) > 1))),
    ('accounts_email_unique',
     (SELECT count(*) FROM (SELECT email FROM src_accounts GROUP BY 1 HAVING count(email) > 1))),
    ('visits_status_accepted',
     (SELECT count(*) FROM src_visits
      WHERE status NOT IN ('booked', 'done', 'cancelled', 'missed'))),
    ('visits_account_exists',
     (SELECT count(account_id) FROM src_visits
      WHERE account_id NOT IN (SELECT id FROM src_accounts))),
    ('visits_place_exists',
     (SELECT count(place_id) FROM src_visits WHERE place_id NOT IN (SELECT id FROM src_places))),
    ('places_latitude_range',
     (SELECT count(*) FROM src_places WHERE isnan(latitude) OR abs(latitude) > 90))
) AS tests(test_name, failures)
