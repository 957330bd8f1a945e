SELECT time_control, count(*) AS games, avg(pause) AS mean_seconds,
    quantile_cont(pause, 0.5) AS median_seconds, quantile_cont(pause, 0.9) AS p90_seconds,
    3600 * count(*) FILTER (user_result = 'win') / nullif(sum(pause), 0) AS wins_per_hour
FROM (${game_pauses})
WHERE pause <= 1200 AND time_control IS NOT NULL
GROUP BY time_control
