WITH members AS (
    SELECT division, lower(username) AS player FROM division_stats
    UNION
    SELECT id, lower(unnest(players)) FROM divisions
)
SELECT g.id, count(d.id) AS candidates, CASE WHEN count(d.id) = 1 THEN min(d.id) END AS division
FROM games g
LEFT JOIN members m ON m.player = lower(g.username)
LEFT JOIN divisions d ON d.id = m.division AND g.end_time BETWEEN d.start_time AND d.end_time
WHERE g.division IS NULL
GROUP BY g.id
