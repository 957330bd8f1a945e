SELECT division, username, coalesce(time_class, '(all)') AS time_class,
    coalesce(user_color, '(all)') AS user_color, count(*) AS games,
    count(*) FILTER (user_result = 'win') AS wins,
    count(*) FILTER (user_result <> 'win' AND opponent_result <> 'win') AS draws,
    count(*) FILTER (user_result <> 'win' AND opponent_result = 'win') AS losses,
    (wins + draws / 2) / count(*) AS score, avg(opponent_rating) AS mean_opponent_rating
FROM (${user_sides})
WHERE username IS NOT NULL AND division IS NOT NULL AND time_class IS NOT NULL
    AND white_result IS NOT NULL AND black_result IS NOT NULL
GROUP BY division, username, CUBE (time_class, user_color)
