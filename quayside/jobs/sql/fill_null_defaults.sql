SELECT id, _version,
       coalesce(country, '') AS country,
       coalesce(tier, 'free') AS tier,
       coalesce(seats, 0) AS seats,
       CAST(coalesce(credit, 0) AS DECIMAL(12, 2)) AS credit,
       [coalesce(tag, '') FOR tag IN coalesce(tags, [])] AS tags,
       coalesce(settings.locale, '') AS locale,
       coalesce(settings.alerts, false) AS alerts,
       coalesce(updated_at, TIMESTAMP '2024-03-29') AS updated_at
FROM replica_profiles
