WITH numbered AS (
    SELECT *, count(*) FILTER (pause > 1200) OVER (
        PARTITION BY username, division ORDER BY end_time, id) AS breaks
    FROM (${game_pauses})
)
SELECT first(id ORDER BY end_time, id) AS first_game, username, division,
    min(end_time) + INTERVAL 1 HOUR AS session_start, max(end_time) + INTERVAL 1 HOUR
        AS session_end,
    count(*) AS games, count(*) FILTER (user_result = 'win') AS wins,
    (epoch_us(max(end_time)) - epoch_us(min(end_time))) // 1000000 AS play_seconds
FROM numbered
GROUP BY username, division, breaks
