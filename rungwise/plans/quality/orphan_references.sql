SELECT table_name, column_name, missing_value, count(*) AS child_rows FROM (
    SELECT 'division_stats' AS table_name, 'division' AS column_name, division AS missing_value
    FROM division_stats ANTI JOIN divisions d ON d.id = division
    UNION ALL
    SELECT 'games', 'division', division FROM games ANTI JOIN divisions d ON d.id = division
    UNION ALL
    SELECT 'games', 'opening_code', opening_code FROM games
    ANTI JOIN openings ON code = opening_code
    UNION ALL
    SELECT 'standings_pages', 'run_id', run_id::VARCHAR
    FROM standings_pages ANTI JOIN import_runs USING (run_id)
    UNION ALL
    SELECT 'game_archives', 'run_id', run_id::VARCHAR
    FROM game_archives ANTI JOIN import_runs USING (run_id)
)
WHERE missing_value IS NOT NULL
GROUP BY ALL
