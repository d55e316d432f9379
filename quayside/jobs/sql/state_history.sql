WITH versions AS (
    SELECT * FROM replica_profiles
    QUALIFY row_number() OVER (PARTITION BY id, _version ORDER BY _synced_at DESC) = 1
),
runs AS (
    SELECT *,
           row_number() OVER in_order - row_number() OVER (
               PARTITION BY id, _is_deleted, country, tier ORDER BY _version) AS run,
           lead(_version) OVER in_order AS next_version,
           lead(if(_is_deleted = 0, 'change', 'delete')) OVER in_order AS next_kind
    FROM versions
    WINDOW in_order AS (PARTITION BY id ORDER BY _version)
)
SELECT id, min(_version) AS from_version, last(next_version ORDER BY _version) AS to_version,
       country, tier, first(updated_at ORDER BY _version) AS started_at, count(*) AS versions,
       last(next_kind ORDER BY _version) AS ended_by
FROM runs
WHERE _is_deleted = 0
GROUP BY id, country, tier, run
