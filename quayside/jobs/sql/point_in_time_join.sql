SELECT visit.id, account_id, ts,
       CASE WHEN profile.id IS NULL THEN 'none' WHEN _is_deleted = 0 THEN 'live' ELSE 'deleted' END
           AS profile_state,
       _version,
       if(_is_deleted = 0, tier, NULL) AS tier,
       if(_is_deleted = 0, country, NULL) AS country
FROM src_visits AS visit
LEFT JOIN replica_profiles AS profile ON profile.id = account_id AND updated_at <= ts
QUALIFY 1 = row_number() OVER (
    PARTITION BY visit.id ORDER BY updated_at DESC, _version DESC, _synced_at DESC)
