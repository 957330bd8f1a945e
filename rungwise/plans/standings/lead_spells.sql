WITH leaders AS (
    SELECT division, ts, arg_max(username, id) AS username FROM division_stats
    WHERE ranking = 1 AND division IS NOT NULL AND username IS NOT NULL AND ts IS NOT NULL
    GROUP BY division, ts
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY division ORDER BY ts)
        - row_number() OVER (PARTITION BY division, username ORDER BY ts) AS led_by_others
    FROM leaders
)
SELECT division, min(ts) AS lead_start, username, lead(min(ts)) OVER spells AS lead_end,
    count(*) AS snapshots, lag(username) OVER spells AS previous_leader
FROM numbered
GROUP BY division, username, led_by_others
WINDOW spells AS (PARTITION BY division ORDER BY min(ts))
