WITH marked AS (
    SELECT *, end_time > lag(end_time) OVER (PARTITION BY username ORDER BY end_time, id)
        + INTERVAL 1200 SECOND AS opens
    FROM (${user_sides}) WHERE username IS NOT NULL AND end_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY username ORDER BY end_time, id) AS breaks
    FROM marked
)
SELECT username, min(end_time) AS session_start, max(end_time) AS session_end, count(*) AS games,
    count(*) FILTER (user_result = 'win') AS wins
FROM numbered
GROUP BY username, breaks
