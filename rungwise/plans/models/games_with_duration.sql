SELECT * EXCLUDE (pause), CASE WHEN pause <= 1200 THEN pause END AS duration
FROM (
    SELECT *, epoch(end_time - lag(end_time) OVER (
        PARTITION BY username, division ORDER BY end_time NULLS LAST, id)) AS pause
    FROM (${division_games})
)
