SELECT name AS opening_short, user_color, count(*) AS games, count(DISTINCT username) AS players,
    avg(CASE WHEN user_result = 'win' THEN 1 WHEN opponent_result = 'win' THEN 0 ELSE 0.5 END)
        AS score,
    avg(1 / (1 + pow(10, (opponent_rating::BIGINT - user_rating) / 400))) AS expected_score,
    count(*) / sum(count(*)) OVER (PARTITION BY user_color) AS share
FROM (${user_sides}) JOIN openings ON code = opening_code
WHERE rules = 'chess' AND username IS NOT NULL AND white_rating IS NOT NULL
    AND black_rating IS NOT NULL AND white_result IS NOT NULL AND black_result IS NOT NULL
GROUP BY name, user_color
