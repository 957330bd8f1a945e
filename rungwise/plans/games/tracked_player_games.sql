-- Case folding is spelled out for Latin names only.
WITH folded AS (
    SELECT *, replace(lower(username), 'ß', 'ss') AS fetched_for,
        replace(lower(white_username), 'ß', 'ss') AS white,
        replace(lower(black_username), 'ß', 'ss') AS black
    FROM games
), sides AS (
    SELECT id, 'white' AS color, white AS player, black AS opponent, white_rating AS rating,
        white_result AS result, black_rating AS opponent_rating, end_time, fetched_for
    FROM folded
    UNION ALL
    SELECT id, 'black', black, white, black_rating, black_result, white_rating, end_time,
        fetched_for
    FROM folded
)
SELECT * EXCLUDE (fetched_for), coalesce(fetched_for = player, false) AS fetched_for_player
FROM sides
WHERE player IN (SELECT fetched_for FROM folded)
