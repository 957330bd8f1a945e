WITH latest AS (
    SELECT * FROM (${parsed_runs}) WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY division ORDER BY fetched_at DESC, run_id DESC) = 1
)
SELECT * FROM divisions WHERE id NOT IN (SELECT division FROM latest)
UNION ALL
SELECT r.division, r.level, r.description, d.players, r.is_active, r.start_time, r.end_time
FROM latest r LEFT JOIN divisions d ON d.id = r.division
