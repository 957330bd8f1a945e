WITH marked AS (
    SELECT *, lead(id) OVER series IS NULL AS is_last,
        if(trophy = lag(trophy) OVER series
            AND ts <= lag(ts) OVER series + INTERVAL 15 MINUTE, 0, 1) AS opens
    FROM (${readings})
    WINDOW series AS (PARTITION BY division, username ORDER BY ts, id)
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY division, username ORDER BY ts, id) AS stretch
    FROM marked
)
SELECT division, username, min(ts) AS rest_start, max(ts) AS rest_end,
    (epoch_us(max(ts)) - epoch_us(min(ts))) // 60000000 AS rest_minutes, trophy,
    bool_or(is_last) AS ongoing
FROM numbered
GROUP BY division, username, stretch, trophy
HAVING rest_minutes >= 15
