-- Games with the seconds since the player's previous one in the division ended.
SELECT *, epoch(end_time - lag(end_time) OVER (
    PARTITION BY username, division ORDER BY end_time, id)) AS pause
FROM (${user_sides})
WHERE username IS NOT NULL AND end_time IS NOT NULL
