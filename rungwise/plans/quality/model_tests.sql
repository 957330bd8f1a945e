-- Holds for models that have rows.
WITH cells AS (
    SELECT 'standings_overview' AS table_name, *
    FROM (SELECT COLUMNS(['ts', 'division', 'username', 'ranking', 'trophy', 'is_most_recent',
            'downtime'])::VARCHAR FROM (${standings_overview}))
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'division_games', *
    FROM (SELECT COLUMNS(* EXCLUDE (division, opening, opening_code, opening_short))::VARCHAR
            FROM (${division_games}))
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'win_streaks', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (${win_streaks}))
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT *, failures = 0 AS passed FROM (
    ${cell_tests}
    UNION ALL
    SELECT table_name, 'division', 'relationships', count(cell) - count(id)
    FROM cells LEFT JOIN divisions ON id = cell
    WHERE column_name = 'division'
    GROUP BY table_name
)
