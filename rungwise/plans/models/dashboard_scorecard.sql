WITH shown AS (
    SELECT division, username, lower(username) AS player, ts, min(ranking) AS ranking,
        max(trophy) AS trophy, max(delta_1d) AS delta_1d, max(downtime_1d) AS downtime_1d
    FROM (${standings_overview})
    WHERE is_most_recent = 1 AND username IS NOT NULL
    GROUP BY ALL
), played AS (
    SELECT division, lower(username) AS player, count(*) AS games,
        count(*) FILTER (user_result = 'win') AS wins, max(end_time) AS last_game
    FROM (${division_games})
    GROUP BY ALL
), streaks AS (
    SELECT division, lower(username) AS player, max(streak) AS longest_streak
    FROM (${win_streaks})
    GROUP BY ALL
)
SELECT division, username, description, ts, ranking, trophy, delta_1d, downtime_1d,
    coalesce(games, 0) AS games, coalesce(wins, 0) AS wins, last_game, longest_streak
FROM shown
LEFT JOIN played USING (division, player)
LEFT JOIN streaks USING (division, player)
JOIN divisions ON id = division
