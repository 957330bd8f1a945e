WITH edition AS (SELECT code, name FROM (${opening_list_refresh}))
SELECT * FROM (
    WITH openings AS (FROM edition), sizes AS (
        SELECT 'openings' AS relation, count(*) AS row_count FROM openings
        UNION ALL SELECT 'divisions', count(*) FROM divisions
        UNION ALL SELECT 'division_stats', count(*) FROM division_stats
        UNION ALL SELECT 'games', count(*) FROM games
        UNION ALL SELECT 'active_standings', count(*) FROM (${active_standings})
        UNION ALL SELECT 'standings_overview', count(*) FROM (${standings_overview})
        UNION ALL SELECT 'division_games', count(*) FROM (${division_games})
        UNION ALL SELECT 'win_streaks', count(*) FROM (${win_streaks})
    ), results AS (
        SELECT * FROM (${source_tests}) UNION ALL SELECT * FROM (${model_tests})
    )
    SELECT relation, row_count, count(test)::INT AS tests,
        count(*) FILTER (NOT passed)::INT AS failed_tests
    FROM sizes LEFT JOIN results ON table_name = relation
    GROUP BY relation, row_count
)
