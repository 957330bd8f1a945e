SELECT time_class, (floor((user_rating::BIGINT - opponent_rating) / 50) * 50)::BIGINT AS gap_from,
    count(*) AS games, count(*) FILTER (user_result = 'win') AS wins,
    count(*) FILTER (user_result <> 'win' AND opponent_result <> 'win') AS draws,
    count(*) FILTER (user_result <> 'win' AND opponent_result = 'win') AS losses,
    count(*) FILTER (user_result = 'win' AND opponent_result = 'timeout') AS wins_on_time,
    count(*) FILTER (user_result = 'timeout' AND opponent_result = 'win') AS losses_on_time,
    wins / count(*) AS win_rate
FROM (${user_sides})
WHERE time_class IS NOT NULL AND white_rating IS NOT NULL AND black_rating IS NOT NULL
    AND white_result IS NOT NULL AND black_result IS NOT NULL
GROUP BY time_class, gap_from
