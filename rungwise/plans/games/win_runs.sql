-- Every run of consecutive wins of a player in a division.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY username, division ORDER BY end_time, id) AS game_no
    FROM (${user_sides})
    WHERE username IS NOT NULL AND division IS NOT NULL AND end_time IS NOT NULL
), won AS (
    SELECT *, game_no - row_number() OVER (PARTITION BY username, division ORDER BY game_no)
        AS missed
    FROM numbered WHERE user_result = 'win'
)
SELECT division, username, count(*) AS wins, min(end_time) AS first_win, max(end_time) AS last_win,
    max(game_no) AS last_game_no
FROM won
GROUP BY division, username, missed
