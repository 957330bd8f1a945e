SELECT lower(if(white_username = username, black_username, white_username)) AS opponent,
    count(*) AS games, sum(count(*)) OVER ()::BIGINT AS total_games
FROM games
WHERE opponent IS NOT NULL
GROUP BY opponent
QUALIFY count(*) * 500 >= total_games
