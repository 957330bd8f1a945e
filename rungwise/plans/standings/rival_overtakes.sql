WITH ranks AS (
    SELECT division, ts, lower(username) AS name, arg_max(ranking, id) AS ranking,
        dense_rank() OVER (PARTITION BY division ORDER BY ts) AS poll
    FROM division_stats
    WHERE division IS NOT NULL AND username IS NOT NULL AND ts IS NOT NULL AND ranking IS NOT NULL
    GROUP BY division, ts, name
), moves AS (
    SELECT b.*, a.ranking AS was
    FROM ranks a JOIN ranks b ON b.division = a.division AND b.name = a.name AND b.poll = a.poll + 1
), listed AS (
    SELECT DISTINCT id AS division, lower(unnest(players)) AS name FROM divisions
)
SELECT p.division, p.ts, p.name AS username, r.name AS rival,
    if(p.was > r.was, 'passed', 'was_passed') AS direction, p.ranking
FROM listed JOIN moves p USING (division, name) JOIN moves r USING (division, ts)
WHERE p.was > r.was AND p.ranking < r.ranking OR p.was < r.was AND p.ranking > r.ranking
