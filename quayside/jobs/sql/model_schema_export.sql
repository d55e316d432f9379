SELECT *
FROM (VALUES
    ('old_accounts', 'id', 1, 'Int64', EXISTS (FROM src_accounts WHERE id IS NULL)),
    ('old_accounts', 'email', 2, 'String', EXISTS (FROM src_accounts WHERE email IS NULL)),
    ('dim_accounts', 'id', 1, 'Int64', EXISTS (FROM src_accounts WHERE id IS NULL)),
    ('dim_accounts', 'username', 2, 'String', EXISTS (FROM src_accounts WHERE username IS NULL)),
    ('dim_accounts', 'age', 3, 'Int16', EXISTS (FROM src_accounts WHERE age IS NULL)),
    ('dim_accounts', 'modified_at', 4, 'DateTime64(6)', EXISTS (FROM src_accounts WHERE modified_at IS NULL)),
    ('dim_places', 'id', 1, 'Int64', EXISTS (FROM src_places WHERE id IS NULL)),
    ('dim_places', 'longitude', 2, 'Float64', EXISTS (FROM src_places WHERE longitude IS NULL)),
    ('dim_places', 'latitude', 3, 'Float64', EXISTS (FROM src_places WHERE latitude IS NULL)),
    ('dim_places', 'is_secret', 4, 'Boolean', EXISTS (FROM src_places WHERE is_secret IS NULL)),
    ('fct_visits', 'id', 1, 'Int64', EXISTS (FROM src_visits WHERE id IS NULL)),
    ('fct_visits', 'account_id', 2, 'Int64', EXISTS (FROM src_visits WHERE account_id IS NULL)),
    ('fct_visits', 'ts', 3, 'DateTime64(6)', EXISTS (FROM src_visits WHERE ts IS NULL)),
    ('fct_visits', 'status', 4, 'String', EXISTS (FROM src_visits WHERE status IS NULL)),
    ('fct_visits', 'amount', 5, 'Decimal(12,2)', EXISTS (FROM src_visits WHERE amount IS NULL))
) AS registry(model_name, column_name, ordinal, data_type, has_nulls)
