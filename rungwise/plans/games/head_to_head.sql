SELECT least(white, black) AS player_a, greatest(white, black) AS player_b, count(*) AS games,
    count(*) FILTER (white_points = if(white < black, 1, 0)) AS a_wins,
    count(*) FILTER (white_points = if(white < black, 0, 1)) AS b_wins,
    count(*) FILTER (white_points = 0.5) AS draws,
    min(end_time) AS first_game, max(end_time) AS last_game
FROM (${pairings})
WHERE white_points IS NOT NULL
GROUP BY player_a, player_b
