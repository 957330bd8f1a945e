WITH players AS (
    SELECT division, username, count(*) AS games, max(end_time) AS last_game
    FROM games
    WHERE username IS NOT NULL AND end_time IS NOT NULL
        AND division IN (SELECT id FROM divisions WHERE is_active)
    GROUP BY division, username
)
SELECT division, username, games, last_game,
    coalesce(max(wins) FILTER (last_game_no = games), 0) AS current_streak,
    coalesce(max(wins), 0) AS best_streak
FROM players LEFT JOIN (${win_runs}) USING (division, username)
GROUP BY division, username, games, last_game
