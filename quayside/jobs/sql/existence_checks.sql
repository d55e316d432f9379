SELECT *
FROM (VALUES
    ('any_visit', EXISTS (FROM src_visits)),
    ('negative_amount', EXISTS (FROM src_visits WHERE amount < 0)),
    ('orphan_visit', EXISTS (FROM src_visits WHERE account_id IS NOT NULL
                             AND account_id NOT IN (SELECT id FROM src_accounts))),
    ('private_change', EXISTS (FROM change_feed WHERE source_table = 'private.accounts')),
    ('coupon_change', EXISTS (FROM change_feed WHERE source_table = 'public.coupons'))
) AS checks(check_name, found)
