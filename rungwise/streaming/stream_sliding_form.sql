SELECT username, window_start, count(*) AS games, count(*) FILTER (user_result = 'win') AS wins,
    avg(opponent_rating) AS mean_opponent_rating
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, end_time) - to_minutes(unnest([0, 15, 30, 45]))
        AS window_start
    FROM (${user_sides}) WHERE username IS NOT NULL AND end_time IS NOT NULL
)
GROUP BY username, window_start
