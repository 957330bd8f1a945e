SELECT * EXCLUDE (run_at, run_id, archive_id, position)
FROM (${absent_entries})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_at, run_id, archive_id, position) = 1
