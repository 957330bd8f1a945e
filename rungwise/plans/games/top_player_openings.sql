WITH used AS (
    SELECT username, user_color, name AS opening_short, count(*) AS games,
        count(*) FILTER (user_result = 'win') AS wins
    FROM (${user_sides}) JOIN openings ON code = opening_code
    WHERE rules = 'chess' AND username IS NOT NULL
    GROUP BY ALL
)
SELECT username, user_color, row_number() OVER (PARTITION BY username, user_color
        ORDER BY games DESC, wins DESC, opening_short)::INT AS place,
    opening_short, games, wins
FROM used
QUALIFY place <= 3
