WITH polls AS (
    SELECT division, lower(username) AS player, ts, trophy, ranking
    FROM (${readings}) WHERE ranking IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY division, lower(username), ts)
), matched AS (
    SELECT g.id, arg_max(p, ts) FILTER (ts < end_time) AS earlier,
        arg_min(p, ts) FILTER (ts >= end_time) AS later
    FROM games g LEFT JOIN polls p ON p.division = g.division AND p.player = lower(g.username)
    GROUP BY g.id
)
SELECT id, earlier.ts AS before_ts, earlier.trophy AS before_trophy, earlier.ranking
    AS before_ranking,
    later.ts AS after_ts, later.trophy AS after_trophy, later.ranking AS after_ranking
FROM matched
