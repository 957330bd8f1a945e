WITH counted AS (
    SELECT i.*, count(*) FILTER (end_time > from_ts AND end_time <= to_ts) AS games,
        count(*) FILTER (end_time > from_ts AND end_time <= to_ts AND user_result = 'win') AS wins
    FROM (${poll_intervals}) i
    JOIN (${user_sides}) g ON g.division = i.division AND lower(g.username) = i.player
    GROUP BY ALL
)
SELECT *, CASE WHEN games = 0 THEN 'no_games' WHEN wins > 0 AND gain <= 0 THEN 'unrewarded'
    ELSE 'explained' END AS status
FROM counted
WHERE games > 0 OR gain <> 0
