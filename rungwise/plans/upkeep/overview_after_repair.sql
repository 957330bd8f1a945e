WITH clean AS (${standings_compaction}), filled AS (
    WITH division_stats AS (FROM clean) SELECT * FROM (${standings_gap_fill})
)
SELECT * EXCLUDE (id), id IS NULL AS is_filled FROM (
    WITH division_stats AS (FROM clean UNION ALL BY NAME FROM filled)
    SELECT * FROM (${overview_by_id})
)
